"""Token-id files: a corpus as one long sequence of ids in the order of document ids.

Documents are dealt into ranges of ids, so each task writes one stretch of the
sequence.  A file is a Parquet table of range-coded blocks, each with the ids of
its documents and its place in the stretch; any block is read without the others.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from heliocast.llm import range_coder, tables
from heliocast.llm.arrow_text import text_blocks
from heliocast.llm.bpe import PieceEncoder, byte_of_character, read_vocabulary, special_tokens
from heliocast.session import fresh_path

END_ID = 0
BLOCK_IDS = 1 << 20
# The library's result for a piece is far larger than its ids, so few are held at once.
BATCH_PIECES = 256


class LibraryPieces(PieceEncoder):
    """Ids by the ``tokenizers`` library, which sees each distinct piece of text once.

    The library gets pieces already cut and in the characters by which the
    vocabulary writes bytes, so only its merging is left to do.
    """

    remembered = 600_000

    def __init__(self, definition: str) -> None:
        parts = json.loads(definition)
        super().__init__(special_tokens(parts))
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        vocab = parts["model"]["vocab"]
        cut = {"added_tokens": [], "normalizer": None, "pre_tokenizer": {"type": "WhitespaceSplit"}, "post_processor": None}
        self.library = Tokenizer.from_str(json.dumps(parts | cut))
        self.library.no_truncation()
        self.library.no_padding()
        # No vocabulary writes a byte as a blank, and no text has the byte 0xFF: it stands between two pieces.
        self.characters = np.full(256, ord(" "), "<u2")
        for character, byte in byte_of_character().items():
            if byte != 0xFF:
                self.characters[byte] = ord(character)
        # Entries are written with one character for each byte.
        self.sizes = np.zeros(max(vocab.values()) + 1, np.int64)
        self.sizes[list(vocab.values())] = list(map(len, vocab))

    def encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        found = []
        for first in range(0, len(pieces), BATCH_PIECES):
            written = self.characters[np.frombuffer(b"\xff".join(pieces[first:first + BATCH_PIECES]), np.uint8)]
            text = written.tobytes().decode("utf-16-le")
            found.append(np.array(self.library.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32))
        ids = np.concatenate(found)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        return ids, np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1, prepend=0)


@lru_cache(maxsize=2)
def _library(definition: str) -> LibraryPieces:
    return LibraryPieces(definition)


def _blocks(batches: Iterable[pa.RecordBatch], encoder: PieceEncoder) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Document ids, counts of token ids and the token ids, whole documents at a time."""
    docs: list[pa.Array] = []
    counts: list[np.ndarray] = []
    ids: list[np.ndarray] = []
    held = 0
    for rows, data, bounds in text_blocks(batches):
        found, cuts = encoder.encode(data, bounds)
        found = np.insert(found, cuts[1:], END_ID)
        docs.append(rows.column("doc_id"))
        counts.append(np.diff(cuts) + 1)
        ids.append(found)
        held += len(found)
        if held >= BLOCK_IDS:
            yield pa.concat_arrays(docs), np.concatenate(counts), np.concatenate(ids)
            docs, counts, ids, held = [], [], [], 0
    if held:
        yield pa.concat_arrays(docs), np.concatenate(counts), np.concatenate(ids)


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of all rows, each document ended by id 0, in ascending order of ``id_col``.

    A null text has the end id alone.  Rows without id come first, and rows of
    one id stand together in any order.
    """
    source = (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
              .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stretch, start = TaskContext.get().partitionId(), 0
        for doc_ids, counts, ids in _blocks(batches, _library(definition.value)):
            whole = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in (doc_ids, pa.array(counts))]
            yield pa.record_batch([pa.array([stretch], pa.int32()), pa.array([start]), *whole,
                                   pa.array([range_coder.encode(ids)], pa.binary())],
                                  ["stretch", "start", "doc_ids", "counts", "block"])
            start += len(ids)

    kind = source.schema["doc_id"].dataType.simpleString()
    source.mapInArrow(run, f"stretch int, start bigint, doc_ids array<{kind}>, counts array<bigint>, block binary").write.parquet(path)


def _placed_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Blocks of the files with ``start`` counted over all files."""
    blocks = spark.read.parquet(path)
    size = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
    # One row per written file.
    ends = blocks.groupBy("stretch").agg(F.max(F.col("start") + size).alias("n"))
    before, places = 0, []
    for stretch, n in ends.orderBy("stretch").collect():
        places.append((stretch, before))
        before += n
    places = spark.createDataFrame(places, "stretch int, before bigint")
    return (blocks.join(F.broadcast(places), "stretch")
            .select("doc_ids", "counts", "block", (F.col("start") + F.col("before")).alias("start")))


def _decoded(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, int]]:
    """Per block the document ids, where each document's ids begin and end, the ids, and how many come before the block."""
    _library.cache_clear()  # a worker that wrote files needs its tables no more
    for batch in batches:
        for i in range(batch.num_rows):
            cuts = np.concatenate([[0], np.cumsum(batch.column("counts")[i].values.to_numpy())])
            yield batch.column("doc_ids")[i].values, cuts, range_coder.decode(batch.column("block")[i].as_py()), batch.column("start")[i].as_py()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, ids)`` of every document in the files; ``start`` counts the ids before it."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, cuts, ids, start in _decoded(batches):
            lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids.view(np.int32)))
            yield pa.record_batch([doc_ids, pa.array(cuts[:-1] + start), lists], ["doc_id", "start", "ids"])

    blocks = _placed_blocks(spark, path)
    return blocks.mapInArrow(run, f"doc_id {_id_type(blocks)}, start bigint, ids array<int>")


def token_file_digests(spark: SparkSession, path: str) -> DataFrame:
    """Place, number of ids and their CRC-32 for every document in the files, worked out where they are decoded."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, cuts, ids, start in _decoded(batches):
            ids = ids.astype("<u4", copy=False)
            yield pa.record_batch([doc_ids, pa.array(cuts[:-1] + start), pa.array(np.diff(cuts)),
                                   pa.array([zlib.crc32(ids[a:b]) for a, b in pairwise(cuts.tolist())], pa.int64())],
                                  ["doc_id", "start", "n_tokens", "ids_crc32"])

    blocks = _placed_blocks(spark, path)
    return blocks.mapInArrow(run, f"doc_id {_id_type(blocks)}, start bigint, n_tokens bigint, ids_crc32 bigint")


def _id_type(blocks: DataFrame) -> str:
    return blocks.schema["doc_ids"].dataType.elementType.simpleString()


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole corpus as token-id files, and report each document as read back from them."""
    path = fresh_path(spark, "token-ids")
    write_token_files(tables.read(spark, tables_dir, "documents"), path)
    return token_file_digests(spark, path)
