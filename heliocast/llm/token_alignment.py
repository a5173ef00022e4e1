"""Alignment of two tokenizers: which tokens cover the same bytes of a text.

Both tokenizers' tokens end at places in the same bytes.  Most tokens match one
to one, so their numbers keep the same distance for a while: such stretches are
skipped by comparing ever longer slices of the two lists of ends.  Where they
differ, tokens are passed until both end together again, which changes the
distance.  Tokens of different tokenizers that share bytes are linked; how often
two ids are linked in the whole corpus tells which ids correspond.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from heliocast.llm import bpe, tables
from heliocast.llm.arrow_text import text_blocks
from heliocast.llm.token_files import LibraryPieces

PIECE_VOCABULARY = "piece_bpe_32k.model"
# Text whose links share one table of id pairs.
CHAPTER_BYTES = 1 << 20
# A chapter takes some 4 MB, so a task holds few of them at a time, however much text it reads.
CHAPTERS_AT_ONCE = 4
# Pieces that each of the two encoders of a process remembers.  Most pieces beyond the common ones never come back.
REMEMBERED = 250_000
_BLANK = "▁"
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


class SentencePieces(bpe.PieceEncoder):
    """Ids of a sentencepiece BPE model for texts that begin with the blank it would add.

    No entry of the vocabulary holds a blank after another character, so words
    with the blanks before them are encoded one by one.  A word that the model
    does not give back byte for byte has the single id ``lossy``.
    """

    def __init__(self, model: bytes) -> None:
        super().__init__({})
        self.library = SentencePieceProcessor(model_proto=model)
        names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        if any(_BLANK in name.lstrip(_BLANK) for name in names):
            raise ValueError("the vocabulary has entries that go on after a word")
        self.entries = [bytes([int(name[3:5], 16)]) if self.library.is_byte(i) else name.replace(_BLANK, " ").encode()
                        for i, name in enumerate(names)]
        self.sizes = np.array([*map(len, self.entries), 0], np.int64)
        self.lossy = len(names)
        self.blank = self.library.piece_to_id(_BLANK)

    def piece_starts(self, data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        blank = data == 0x20
        starts = np.append(False, blank[1:] & ~blank[:-1]) if len(data) else blank
        starts[cuts[:-1][cuts[:-1] < cuts[1:]]] = True
        return np.flatnonzero(starts)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # The library puts a blank before each text, and gives no ids for an empty one.
        texts = [piece.decode().removeprefix(" ") for piece in pieces]
        found = [ids or [self.blank] for ids in self.library.encode(texts, num_threads=1)]
        ids, counts = bpe.joined(found)
        ends = np.cumsum(self.sizes[ids])[np.cumsum(counts) - 1]
        if (np.diff(ends, prepend=0) == [*map(len, pieces)]).all() and self._text(ids.tolist()) == b"".join(pieces):
            return ids, counts
        return bpe.joined([ids if self._text(ids) == piece else [self.lossy] for piece, ids in zip(pieces, found)])

    def _text(self, ids: list[int]) -> bytes:
        return b"".join(map(self.entries.__getitem__, ids))


@lru_cache(maxsize=1)
def _encoders(definition: str, model: bytes) -> tuple[LibraryPieces, SentencePieces]:
    byte_level = LibraryPieces(definition)
    byte_level.special = {}  # written out in a text, special tokens are text like any other
    byte_level.forget()
    encoders = byte_level, SentencePieces(model)
    for encoder in encoders:
        encoder.remembered = REMEMBERED
    return encoders


def irregular_groups(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """``(a, after_a, b, after_b)``: tokens of each smallest group in which they are not one to one.

    Both lists must end at the same place.  All other tokens match one to one.
    """
    a, b = ends_a.tolist(), ends_b.tolist()
    found: list[int] = []
    i = shift = 0
    n = len(a)
    while i < n:
        x, y = a[i], b[i + shift]
        if x == y:
            i += 1
            # Probe twice as far while all ends agree, then half as far down to the last that does.
            step = 2
            while i < n and a[i] == b[i + shift] and a[i:i + step] == b[i + shift:i + shift + step]:
                i += step
                step *= 2
            while step > 2 and i < n:
                step //= 2
                if a[i:i + step] == b[i + shift:i + shift + step]:
                    i += step
            continue
        first, j = i, i + shift
        other = j
        while x != y:
            if x < y:
                i += 1
                x = a[i]
            else:
                j += 1
                y = b[j]
        i += 1
        j += 1
        found += (first, i, other, j)
        shift = j - i
    return np.array(found, np.int64).reshape(-1, 4)


def _inside(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    edge = np.zeros(n + 1, np.int64)
    edge[starts] += 1
    edge[ends] -= 1
    return np.cumsum(edge)[:-1] > 0


def align(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked tokens as two lists of numbers in the order of the text, and the tokens of A that end a group."""
    groups = irregular_groups(ends_a, ends_b)
    odd_a, odd_b = _inside(groups[:, 0], groups[:, 1], len(ends_a)), _inside(groups[:, 2], groups[:, 3], len(ends_b))
    # Within a group every end closes the part that two tokens share.
    shared = np.union1d(ends_a[odd_a], ends_b[odd_b])
    a = np.concatenate([np.flatnonzero(~odd_a), np.searchsorted(ends_a, shared)])
    b = np.concatenate([np.flatnonzero(~odd_b), np.searchsorted(ends_b, shared)])
    order = np.argsort(a + b, kind="stable")
    last = ~odd_a
    last[groups[:, 1] - 1] = True
    return a[order], b[order], np.flatnonzero(last)


@lru_cache(maxsize=1)
def _decimals(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of the numbers below ``n``, with room for a separator, and how many there are."""
    texts = np.array([b"%d" % i for i in range(n)])
    table = np.zeros((n, texts.dtype.itemsize + 1), np.uint8)
    table[:, :-1] = texts.view(np.uint8).reshape(n, -1)
    return table, np.char.str_len(texts)


def _group_texts(ids_a: np.ndarray, ids_b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, cuts: np.ndarray) -> list[memoryview]:
    """``a1,a2|b1;a3|b2`` for each text; ``last_a`` and ``last_b`` end the groups, ``cuts`` count groups of texts."""
    of_a, of_b = np.searchsorted(last_a, np.arange(len(ids_a))), np.searchsorted(last_b, np.arange(len(ids_b)))
    place_a = np.arange(len(ids_a)) + np.append(0, last_b + 1)[of_a]
    place_b = np.arange(len(ids_b)) + last_a[of_b] + 1
    ids, marks = np.empty(len(ids_a) + len(ids_b), np.int64), np.full(len(ids_a) + len(ids_b), ord(","), np.uint8)
    ids[place_a], ids[place_b] = ids_a, ids_b
    marks[place_a[last_a]], marks[place_b[last_b]] = ord("|"), ord(";")
    digits, sizes = _decimals(1 << max(16, int(ids.max(initial=0)).bit_length()))
    rows, sizes = digits[ids], sizes[ids]
    rows[np.arange(len(ids)), sizes] = marks
    out = memoryview(rows[np.arange(rows.shape[1]) <= sizes[:, None]])
    ends = np.append(0, np.cumsum(sizes + 1))
    bounds = ends[np.append(0, place_b[last_b] + 1)[cuts]].tolist()
    return [out[a:max(b - 1, a)] for a, b in pairwise(bounds)]


def _tokens(encoder: bpe.PieceEncoder, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ids, cuts = encoder.encode(data, bounds)
    return ids.astype(np.int64), cuts


def _aligned(data: np.ndarray, bounds: np.ndarray, encoders: tuple[LibraryPieces, SentencePieces]) -> tuple[dict, np.ndarray]:
    """Counts and group digests of the texts of a block, and the linked id pairs in order."""
    (ids_a, cuts_a), (ids_b, cuts_b) = (_tokens(e, data, bounds) for e in encoders)
    n = len(bounds) - 1
    lossy = np.append(0, np.cumsum(ids_b == encoders[1].lossy))
    usable = lossy[cuts_b[1:]] == lossy[cuts_b[:-1]]
    counts = [np.diff(cuts) * usable for cuts in (cuts_a, cuts_b)]
    ids_a, ids_b = (ids[np.repeat(usable, np.diff(cuts))] for ids, cuts in ((ids_a, cuts_a), (ids_b, cuts_b)))
    ends_a, ends_b = (np.cumsum(e.sizes[ids]) for e, ids in zip(encoders, (ids_a, ids_b)))
    a, b, last_a = align(ends_a, ends_b)
    text = np.repeat(np.arange(n), counts[0])
    groups = np.bincount(text[last_a], minlength=n)
    listed = _group_texts(ids_a, ids_b, last_a, np.searchsorted(ends_b, ends_a[last_a]), np.append(0, np.cumsum(groups)))
    found = dict(zip(_COUNTS, (*counts, groups, np.bincount(text[a], minlength=n))))
    found["groups_sha256"] = [hashlib.sha256(x).hexdigest() if len(x) else "" for x in listed]
    return found, ids_a[a] << 32 | ids_b[b]


def _chapter(number: int, doc_ids: pa.Array, found: dict, linked: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """One row for many texts: what is known of each, the distinct id pairs, and the pairs' places link by link."""
    pairs, links, counts = np.unique(linked, return_inverse=True, return_counts=True)
    # The bytes of equal weight stand together, since most of the upper ones are 0.
    planes = np.ascontiguousarray(links.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    columns = [doc_ids, *(pa.array(x) for x in (*found.values(), pairs, counts))]
    return pa.record_batch([pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns),
                            pa.array([planes.tobytes()], pa.binary())], names)


def read_model(path: str | None = None) -> bytes:
    """A sentencepiece model file, by default the 32k one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY), "rb") as file:
        return file.read()


def _chapters(docs: DataFrame, vocabulary: str | None, piece_model: str | None) -> DataFrame:
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join(["chapter bigint", f"doc_id array<{kind}>", *(f"{c} array<bigint>" for c in _COUNTS),
                        "groups_sha256 array<string>", "pairs array<bigint>", "counts array<bigint>", "links binary"])
    names = [field.split()[0] for field in schema.split(", ")]
    files = docs.sparkSession.sparkContext.broadcast((bpe.read_vocabulary(vocabulary), read_model(piece_model)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(*files.value)
        first = TaskContext.get().partitionId() << 32
        for number, (rows, data, bounds) in enumerate(text_blocks(batches, size=CHAPTER_BYTES), first):
            yield _chapter(number, rows.column("doc_id"), *_aligned(data, bounds, encoders), names)
        for encoder in encoders:  # the worker stays for other stages, which need the memory
            encoder.forget()
        pa.default_memory_pool().release_unused()

    return docs.mapInArrow(run, schema)


def pair_counts(chapters: DataFrame) -> DataFrame:
    """``(pair, n, best)``: links of each id pair in the corpus, and whether no pair with its B id has more."""
    counted = (chapters.select(F.explode(F.arrays_zip("pairs", "counts")).alias("x"))
               .groupBy(F.col("x.pairs").alias("pair")).agg(F.sum("x.counts").alias("n")))
    # At most one row for each entry of vocabulary A.
    of_b = Window.partitionBy(F.col("pair").bitwiseAND(F.lit((1 << 32) - 1)))
    return counted.withColumn("best", F.col("n") == F.max("n").over(of_b))


def _weigh(placed: DataFrame, kind: str) -> DataFrame:
    """Rows of texts from chapters with ``known``, the corpus-wide counts of their id pairs."""
    columns = ["doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                links = np.frombuffer(batch.column("links")[i].as_py(), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()
                known = batch.column("known")[i].values
                n, best = np.zeros((2, len(known) if known is not None else 0), np.int64)
                if len(n):
                    place = known.field("place").to_numpy()
                    n[place], best[place] = known.field("n").to_numpy(), known.field("best").to_numpy(zero_copy_only=False)
                lists = {c: batch.column(c)[i].values for c in ("doc_id", *_COUNTS, "groups_sha256")}
                cuts = np.append(0, np.cumsum(lists["n_links"].to_numpy()))
                for name, weight in (("n_best", best), ("count_sum", n)):
                    lists[name] = pa.array(np.diff(np.append(0, np.cumsum(weight[links]))[cuts]))
                yield pa.record_batch([lists[c] for c in columns], columns)

    return placed.mapInArrow(run, ", ".join([f"doc_id {kind}", *(f"{c} bigint" for c in columns[1:-1]), "groups_sha256 string"]))


def align_tokenizers(docs: DataFrame, vocabulary: str | None = None, piece_model: str | None = None,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE (A) and a sentencepiece BPE (B) match in every row's text.

    Per row: tokens of both, groups between common ends, links between tokens
    that share bytes, ``n_best`` links whose id pair is the most frequent one
    for its B id in the corpus, ``count_sum`` of all links' corpus-wide counts,
    and a digest of the groups.  Null and empty texts, and those that one of the
    tokenizers does not give back byte for byte, have zeros and an empty digest.
    """
    text = F.col(text_col).cast("string")
    source = docs.select(F.col(id_col).alias("doc_id"), F.when(text != "", F.concat(F.lit(" "), text)).alias("text"))
    chapters = tables.stored(_chapters(source, vocabulary, piece_model), "alignment", CHAPTERS_AT_ONCE)
    found = (chapters.select("chapter", F.posexplode("pairs").alias("place", "pair"))
             .join(pair_counts(chapters), "pair")
             .groupBy("chapter").agg(F.collect_list(F.struct("place", "n", "best")).alias("known")))
    return _weigh(chapters.drop("pairs", "counts").join(found, "chapter", "left"), source.schema["doc_id"].dataType.simpleString())


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens match in every document of the corpus."""
    return align_tokenizers(tables.read(spark, tables_dir, "documents"))
