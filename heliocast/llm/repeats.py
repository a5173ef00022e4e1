"""Substring deduplication: passages of many words that an earlier document has too.

Documents are grouped by winnowed anchors, so that every shared passage of
``span`` words has a common one inside it.  Round each shared anchor the match is
extended both ways, window by window: every window that holds the anchor is
looked up among all documents' windows.  Neighbouring windows that were found
make up the maximal repeats.  Extension by windows instead of by pairs of
documents keeps the work in proportion to the repeated text, however many
documents share a passage.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.llm import tables
from heliocast.llm.arrow_text import NOT_SPACE, gram_hashes, scramble, span_hashes, spans, text_blocks, windows, winnow

GRAM = 10
# Bits of the filter of shared anchors: 16 MB for any corpus.  A fuller filter lets more windows through to the join.
FILTER_BITS = 1 << 27
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_RESULT = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>, kept_sha256 string"


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = spans(NOT_SPACE[data], bounds)
    return span_hashes(data, starts, ends), first


def anchors(docs: DataFrame, span: int) -> DataFrame:
    """``(doc_id, hash)``: chosen k-grams of every document."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            words, first = _word_hashes(data, bounds)
            at, hashes = winnow(words, first, min(GRAM, span), span)
            owner = np.searchsorted(first, at, side="right") - 1
            yield pa.record_batch([rows.column("doc_id").take(pa.array(owner)), pa.array(hashes.view(np.int64))], ["doc_id", "hash"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, hash bigint")


def in_several(rows: DataFrame) -> DataFrame:
    """The hashes that documents of different ids have."""
    return (rows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            .where("first < last").select("hash"))


def hash_filter(hashes: DataFrame) -> np.ndarray:
    """One bit for each slot that some hash falls into, in 64-bit words."""
    slot = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    found = (hashes.select(slot.alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toPandas())
    words = np.zeros(FILTER_BITS // 64, np.uint64)
    words[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64).view(np.uint64)
    return words


def windows_near(docs: DataFrame, shared: np.ndarray, span: int) -> DataFrame:
    """``(row, doc_id, hash, more, place)``: the windows that hold an anchor in the filter ``shared``.

    ``hash`` and ``more`` are two independent hashes of a window, of 80 bits in
    all: among 10**12 unequal windows, less than one pair is expected to agree.
    """
    gram = min(GRAM, span)
    bits = docs.sparkSession.sparkContext.broadcast(shared)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            words, first = _word_hashes(data, bounds)
            anchor, hashes = winnow(words, first, gram, span)
            slot = hashes & np.uint64(FILTER_BITS - 1)
            anchor = anchor[(bits.value[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)]
            begins = first[np.searchsorted(first, anchor, side="right") - 1]
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, np.maximum(anchor - (span - gram), begins), 1)
            np.add.at(edge, anchor + 1, -1)
            at = windows(first, span)
            at = at[np.cumsum(edge)[at] > 0]
            owner = np.searchsorted(first, at, side="right") - 1
            yield pa.record_batch([*(rows.column(c).take(pa.array(owner)) for c in ("row", "doc_id")),
                                   pa.array(gram_hashes(words, at, span).view(np.int64)),
                                   pa.array(gram_hashes(scramble(~words), at, span).astype(np.uint16).view(np.int16)),
                                   pa.array((at - first[owner]).astype(np.int32))], ["row", "doc_id", "hash", "more", "place"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"row bigint, doc_id {kind}, hash bigint, more smallint, place int")


def _removed(n_words: int, places: list[int], span: int) -> list[tuple[int, int]]:
    """Maximal runs of words under the windows that start at ``places``."""
    found: list[tuple[int, int]] = []
    for place in sorted(places):
        end = min(place + span, n_words)
        if found and place <= found[-1][1]:
            found[-1] = (found[-1][0], end)
        else:
            found.append((place, end))
    return found


def _cut(found: DataFrame, span: int) -> DataFrame:
    ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text, places in zip(batch.column("text"), batch.column("repeats")):
                words = _WORD.findall(text.as_py() or "")
                removed = _removed(len(words), places.as_py() or [], span)
                kept, done = [], 0
                for start, end in removed:
                    kept += words[done:start]
                    done = end
                kept += words[done:]
                out.append((len(words), len(words) - len(kept), [{"start": a, "end": b} for a, b in removed],
                            hashlib.sha256(" ".join(kept).encode()).hexdigest()))
            columns = list(zip(*out)) or [(), (), (), ()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                   pa.array(columns[2], ranges), pa.array(columns[3], pa.string())],
                                  ["doc_id", "n_words", "n_removed", "removed", "kept_sha256"])

    kind = found.schema["doc_id"].dataType.simpleString()
    return found.select("doc_id", "text", "repeats").mapInArrow(run, f"doc_id {kind}, {_RESULT}")


def repeated_passages(docs: DataFrame, span: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Maximal repeats of every row: word ranges under windows that start in a document of smaller id too.

    Returns ``(doc_id, n_words, n_removed, removed, kept_sha256)``; the digest is
    that of the words left, joined by one space.  The first document with a
    passage keeps it, as do rows of equal or null id, which come before none
    another.  Passages repeated only within one document stay.
    """
    text = F.col(text_col).cast("string")
    # Rows of equal id and text have the same repeats, so a hash of both names a row in every scan.
    source = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(id_col, text).alias("row"))
    near = windows_near(source, hash_filter(in_several(anchors(source, span))), span)
    earliest = near.groupBy("hash", "more").agg(F.min("doc_id").alias("first"))
    repeats = (near.join(earliest, ["hash", "more"]).where("first < doc_id")
               .groupBy("row").agg(F.collect_set("place").alias("repeats")))
    return _cut(source.join(repeats, "row", "left"), span)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document in the corpus once earlier documents' passages are removed."""
    found = repeated_passages(tables.read(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256", "removed")
