"""Byte-level BPE by backtracking over longest matches.

An Aho-Corasick automaton finds the longest vocabulary entry at every byte of a
piece.  Two neighbouring tokens are compatible if no merge would have joined
across their border while they were formed; a chain of compatible tokens is
exactly what applying the merges in order gives.  The encoder takes the longest
token that fits, falls back to shorter ones, and steps back from dead ends,
which it never visits twice.  Ids are decoded through a table of offsets.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.llm import tables
from heliocast.llm.arrow_text import text_blocks
from heliocast.llm.pieces import code_points, piece_starts

VOCABULARY = "byte_bpe_50k.json"
# Pieces and pairs of tokens that are remembered; beyond that a process starts afresh.
REMEMBERED = 300_000
REMEMBERED_BYTES = 16 << 20
STRETCH_BYTES = 4 << 20
_UNMADE = -1


def byte_of_character() -> dict[str, int]:
    """Vocabulary files write printable Latin-1 bytes as themselves and the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def special_tokens(definition: dict) -> dict[bytes, int]:
    """Tokens that are never cut, with their ids."""
    return {t["content"].encode(): t["id"] for t in definition["added_tokens"]}


def word_borders(data: np.ndarray) -> np.ndarray:
    """Blanks between two ASCII letters: whatever stands before one never changes the pieces after it."""
    letters = ((data | 32) >= 0x61) & ((data | 32) <= 0x7A)
    return np.flatnonzero((data[1:-1] == 0x20) & letters[:-2] & letters[2:]) + 1


def joined(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one, and how many ids each had."""
    return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))


class PieceEncoder:
    """Cuts texts into pieces and remembers the ids of those seen; subclasses encode the others."""

    remembered = REMEMBERED

    def __init__(self, special: dict[bytes, int]) -> None:
        self.special = special
        self.forget()

    def forget(self) -> None:
        """Start afresh without remembered pieces."""
        self.known: dict[bytes, int] = {}
        self.held = 0
        self.ids = array("I")
        self.begins = array("q", [0])
        self._remember([*self.special], np.array([*self.special.values()], np.uint32), np.ones(len(self.special), np.int64))

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several pieces, one piece after another, and how many ids each has."""
        raise NotImplementedError

    def _remember(self, pieces: list[bytes], ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Keep the ids of new pieces, and return the numbers under which they are found."""
        first = len(self.begins) - 1
        self.begins.frombytes((len(self.ids) + np.cumsum(counts)).tobytes())
        self.ids.frombytes(ids.tobytes())
        self.held += sum(map(len, pieces))
        self.known.update(zip(pieces, range(first, first + len(pieces))))
        return np.arange(first, first + len(pieces))

    def piece_starts(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """Bytes at which pieces start; ``cuts`` are bounds that none of them crosses."""
        codes, char_cuts = code_points(data, cuts)
        starts = piece_starts(codes, char_cuts)
        return starts if len(codes) == len(data) else np.flatnonzero((data & 0xC0) != 0x80)[starts]

    def _special_places(self, data: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int]]:
        """Start and end of the special tokens written out in the texts."""
        whole, found = data.tobytes() if self.special else b"", []
        for token in self.special:
            at = whole.find(token)
            while at >= 0:
                text = np.searchsorted(bounds, at, side="right")
                if at + len(token) <= bounds[text]:
                    found.append((at, at + len(token)))
                at = whole.find(token, at + len(token))
        return sorted(found)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and where each text's ids begin and end.

        Long texts are encoded in stretches, so they need little more memory than their ids.
        """
        if len(data) <= STRETCH_BYTES:
            return self._encode_stretch(data, bounds)
        borders = word_borders(data)
        near = np.searchsorted(borders, np.arange(STRETCH_BYTES // 2, len(data), STRETCH_BYTES // 2))
        cuts = np.union1d(bounds, borders[near[near < len(borders)]])
        ids, counts = [], []
        first = 0
        while first < len(cuts) - 1:
            last = max(int(np.searchsorted(cuts, cuts[first] + STRETCH_BYTES, side="right")) - 1, first + 1)
            found, ends = self._encode_stretch(data[cuts[first]:cuts[last]], cuts[first:last + 1] - cuts[first])
            ids.append(found)
            counts.append(np.diff(ends))
            first = last
        total = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
        return np.concatenate(ids), total[np.searchsorted(cuts, bounds)]

    def _encode_stretch(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cuts, specials = bounds, self._special_places(data, bounds)
        if specials:
            cuts = np.unique(np.concatenate([bounds, np.array(specials).ravel()]))
        starts = self.piece_starts(data, cuts)
        if specials:
            begins, ends = np.array(specials).T
            starts = starts[starts >= np.append(0, ends)[np.searchsorted(begins, starts)]]
        offsets = np.append(starts, len(data)).astype(np.int64)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)]).dictionary_encode()
        rows, which = self._rows(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()), pieces.indices.to_numpy()

        begins, after = (np.frombuffer(self.begins, np.int64)[rows + i][which] for i in (0, 1))
        total = np.concatenate([[0], np.cumsum(after - begins)])
        ids = np.frombuffer(self.ids, np.uint32)[np.repeat(begins - total[:-1], after - begins) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, bounds)]

    def _rows(self, pieces: list[bytes]) -> np.ndarray:
        """Numbers under which the ids of some distinct pieces are remembered."""
        if len(self.known) > self.remembered or self.held > REMEMBERED_BYTES:
            self.forget()
        rows = np.fromiter(map(self.known.get, pieces, repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(rows < 0)
        if len(unknown):
            fresh = [pieces[i] for i in unknown.tolist()]
            rows[unknown] = self._remember(fresh, *self.encode_pieces(fresh))
        return rows


class Bpe(PieceEncoder):
    """Encoder and decoder for one vocabulary file of the ``tokenizers`` library."""

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        to_byte = byte_of_character()
        vocab = {bytes(to_byte[c] for c in token): i for token, i in parts["model"]["vocab"].items()}
        super().__init__(special_tokens(parts))
        merges = [m.split(" ") if isinstance(m, str) else m for m in parts["model"]["merges"]]

        entries = {i: token for token, i in [*vocab.items(), *self.special.items()]}
        count = max(entries) + 1
        self.sizes = np.array([len(entries.get(i, b"")) for i in range(count)], np.int64)
        self.offsets = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(entries.get(i, b"") for i in range(count)), np.uint8)

        self.size = self.sizes.tolist()
        self.made = [_UNMADE] * count
        self.halves = [(0, 0)] * count
        self.merge: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(merges):
            a, b = (bytes(to_byte[c] for c in half) for half in (left, right))
            token = vocab[a + b]
            self.merge[vocab[a], vocab[b]] = rank
            if self.made[token] == _UNMADE:
                self.made[token], self.halves[token] = rank, (vocab[a], vocab[b])
        self.shorter = [-1] * count
        self.longest = ahocorasick.Automaton()
        for token, i in vocab.items():
            self.shorter[i] = next((vocab[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in vocab), -1)
            self.longest.add_word(token.decode("latin-1"), i)
        self.longest.make_automaton()

    def compatible(self, a: int, b: int) -> bool:
        """Whether merging leaves the border between ``a`` and ``b`` alone."""
        before = len(self.merge)
        while True:
            if self.merge.get((a, b), before) < before:
                return False
            # Undo the later of the two tokens; of equal merges the left one came first.
            if self.made[a] > self.made[b]:
                before, a = self.made[a], self.halves[a][1]
            elif self.made[b] != _UNMADE:
                before, b = self.made[b] + 1, self.halves[b][0]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one piece."""
        size, shorter, pairs = self.size, self.shorter, self.pairs
        end = len(piece)
        longest = [-1] * (end + 1)
        for last, token in self.longest.iter(piece.decode("latin-1")):
            longest[last + 1 - size[token]] = token
        out: list[int] = []
        dead: set[int] = set()
        at, token = 0, longest[0]
        while at < end:
            while token >= 0:
                if at + size[token] not in dead:
                    if not out:
                        break
                    pair = out[-1] << 32 | token
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self.compatible(out[-1], token)
                    if fits:
                        break
                token = shorter[token]
            if token >= 0:
                out.append(token)
                at += size[token]
                token = longest[at]
            else:
                dead.add(at)
                token = out.pop()
                at -= size[token]
        return out

    def forget(self) -> None:
        super().forget()
        self.pairs: dict[int, bool] = {}

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.pairs) > self.remembered:
            self.pairs.clear()
        return joined([*map(self.encode_piece, pieces)])

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of a sequence of ids."""
        sizes = self.sizes[ids]
        total = np.cumsum(sizes)
        return self.bytes[np.repeat(self.offsets[ids] - (total - sizes), sizes) + np.arange(total[-1] if len(total) else 0)]


@lru_cache(maxsize=2)
def load(definition: str) -> Bpe:
    """The encoder, built once in each Python process."""
    return Bpe(definition)


def read_vocabulary(path: str | None = None) -> str:
    """Text of a vocabulary file, by default the 50k one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)`` for every row; a null text has no ids.

    ``vocabulary`` is the path of a file that the driver reads and sends to the
    executors.  A special token written out in a text gets its own id.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(definition.value)
        for rows, data, bounds in text_blocks(batches):
            ids, cuts = bpe.encode(data, bounds)
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.record_batch([rows.column("doc_id"), lists], ["doc_id", "ids"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, ids array<int>")


def encoding_digests(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row the number of ids, and SHA-256 of the ids and of the text decoded from them."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(definition.value)
        for rows, data, bounds in text_blocks(batches):
            ids, cuts = bpe.encode(data, bounds)
            texts = [ids[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            yield pa.record_batch(
                [rows.column("doc_id"), pa.array(np.diff(cuts)),
                 pa.array([hashlib.sha256(x.astype("<u4")).hexdigest() for x in texts]),
                 pa.array([hashlib.sha256(bpe.decode(x)).hexdigest() for x in texts])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def document_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document in the corpus, encoded and decoded again."""
    return encoding_digests(tables.read(spark, tables_dir, "documents"))
