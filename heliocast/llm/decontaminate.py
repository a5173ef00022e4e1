"""Benchmark decontamination by winnowed fingerprints.

Both sides keep the smallest k-gram hash of every sliding window, so any run of
``window`` shared words has a shared fingerprint.  A join of the fingerprints
gives alignments of documents with items; comparing the words along each
alignment extends the hits and drops hash collisions.  An item shorter than a
window is fingerprinted whole, and looked for at every place.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.llm import tables
from heliocast.llm.arrow_text import ALPHANUMERIC, gram_hashes, lower_ascii, span_hashes, spans, text_blocks, windows, winnow
from heliocast.sources.sinks import materialize

GRAM = 8
# Slots of the filter that spares the join most fingerprints; a fixed 4 MB, whatever the benchmark's size.
FILTER_SLOTS = 1 << 22
# Texts of a benchmark up to this size are looked up in every task; those of a larger one travel with the alignments.
BROADCAST_BYTES = 32 << 20
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").translate(_LOWER))


def _block_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the words of each text."""
    data = lower_ascii(data)
    starts, ends, first = spans(ALPHANUMERIC[data], bounds)
    return span_hashes(data, starts, ends), first


def benchmark_fingerprints(items: DataFrame, window: int) -> DataFrame:
    """``(item, size, hash, at)``: the fingerprints of each item, ``size`` being its words if under a window."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            words, first = _block_hashes(data, bounds)
            counts = np.diff(first)
            found = [winnow(words, first, min(GRAM, window), window)]
            for size in range(1, window):
                whole = first[:-1][counts == size]
                found.append((whole, gram_hashes(words, whole, size)))
            at, hashes = (np.concatenate(x) for x in zip(*found))
            owner = np.searchsorted(first, at, side="right") - 1
            yield pa.record_batch([rows.column("item").take(pa.array(owner)), pa.array(np.minimum(counts[owner], window)),
                                   pa.array(hashes.view(np.int64)), pa.array(at - first[owner])],
                                  ["item", "size", "hash", "at"])

    return items.select("item", "text").mapInArrow(run, "item bigint, size bigint, hash bigint, at bigint")


def _document_fingerprints(docs: DataFrame, window: int, short: list[int], slots: np.ndarray) -> DataFrame:
    """Words of each document, and its fingerprints that may be an item's; only with such is the text kept."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(FILTER_SLOTS, bool)
        wanted[slots] = True
        for rows, data, bounds in text_blocks(batches):
            words, first = _block_hashes(data, bounds)
            found = [winnow(words, first, min(GRAM, window), window)]
            for size in short:
                at = windows(first, size)
                found.append((at, gram_hashes(words, at, size)))
            at, hashes = (np.concatenate(x) for x in zip(*found))
            hit = wanted[hashes & np.uint64(FILTER_SLOTS - 1)]
            at, hashes = at[hit], hashes[hit]
            order = np.argsort(at, kind="stable")
            at, hashes = at[order], hashes[order]
            cuts = np.searchsorted(at, first)
            owner = np.searchsorted(first, at, side="right") - 1
            lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(x))
                     for x in (hashes.view(np.int64), at - first[owner])]
            texts = rows.column("text").take(pa.array(np.arange(rows.num_rows), mask=np.diff(cuts) == 0))
            yield pa.record_batch([rows.column("doc_id"), pa.array(np.diff(first)), *lists, texts],
                                  ["doc_id", "n_words", "hashes", "places", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, n_words bigint, hashes array<bigint>, places array<bigint>, text string")


def matched_words(words: list[str], item: list[str], shift: int, window: int) -> list[int]:
    """Places in ``words`` that lie in a run of ``window`` words equal to ``item`` moved by ``shift``."""
    found, run = [], 0
    least = min(window, len(item))
    begin, end = max(shift, 0), min(shift + len(item), len(words))
    for i in range(begin, end + 1):
        if i < end and words[i] == item[i - shift]:
            run += 1
        else:
            if run >= least:
                found.extend(range(i - run, i))
            run = 0
    return found


def _extend(candidates: DataFrame, window: int, texts: Broadcast[dict[int, str]] | None) -> DataFrame:
    """Hit words and items of each candidate document, from its text and its alignments with items.

    The items' texts are those in ``texts``, or without it those beside the alignments.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = lru_cache(maxsize=1024)(_words)
        for batch in batches:
            n_hit, items = [], []
            for text, found in zip(batch.column("text"), batch.column("found")):
                words, hit, of = _words(text.as_py()), set(), set()
                for alignment in found.as_py() or ():
                    item = split(texts.value[alignment["item"]] if texts else alignment["text"])
                    for shift in alignment["shifts"]:
                        if places := matched_words(words, item, shift, window):
                            hit.update(places)
                            of.add(alignment["item_id"])
                n_hit.append(len(hit))
                items.append(sorted(str(x) for x in of if x is not None))
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_words"), pa.array(n_hit, pa.int64()),
                                   pa.array(items, pa.list_(pa.string()))], ["doc_id", "n_words", "n_hit", "items"])

    kind = candidates.schema["doc_id"].dataType.simpleString()
    return candidates.mapInArrow(run, f"doc_id {kind}, n_words bigint, n_hit bigint, items array<string>")


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_percent: int = 5,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_hit, items, contaminated)`` for every row of ``docs``.

    A word is hit if it lies in an occurrence of ``window`` consecutive words of
    an item, or of a whole item that is shorter.  A document is contaminated
    when at least ``least_percent`` of its words are hit.  ``items`` are the
    distinct ids, in string order, of items that occur; an item without id hits
    words but isn't listed.  Null texts have no words; an item without words
    occurs nowhere.  Repeated documents are judged one by one.
    """
    items = materialize(benchmark.select(F.monotonically_increasing_id().alias("item"), F.col("item_id"),
                                         F.col("text").cast("string").alias("text")))
    prints = materialize(benchmark_fingerprints(items, window))
    short = [r.size for r in prints.where(F.col("size") < window).select("size").distinct().collect()]
    slot = F.col("hash").bitwiseAND(F.lit(FILTER_SLOTS - 1)).alias("slot")
    slots = prints.select(slot).distinct().toPandas()["slot"].to_numpy(np.int64)

    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = None
    if size <= BROADCAST_BYTES:
        texts = docs.sparkSession.sparkContext.broadcast({r.item: r.text for r in items.select("item", "text").collect()})
        items = items.withColumn("text", F.lit(None).cast("string"))

    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    scanned = materialize(_document_fingerprints(source, window, sorted(short), slots)
                          .withColumn("row", F.monotonically_increasing_id()))
    hits = (scanned.where("text is not null").select("row", F.explode(F.arrays_zip("hashes", "places")).alias("h"))
            .select("row", F.col("h.hashes").alias("hash"), F.col("h.places").alias("place")))
    found = (hits.join(prints, "hash").groupBy("row", "item").agg(F.collect_set(F.expr("place - at")).alias("shifts"))
             .join(items, "item").groupBy("row").agg(F.collect_list(F.struct("item", "item_id", "text", "shifts")).alias("found")))
    candidates = scanned.where("text is not null").join(found, "row", "left").select("doc_id", "n_words", "text", "found")
    clean = (scanned.where("text is null")
             .select("doc_id", "n_words", F.lit(0).cast("bigint").alias("n_hit"), F.array().cast("array<string>").alias("items")))
    return (_extend(candidates, window, texts).union(clean)
            .withColumn("contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {int(least_percent)} * n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, least_percent: int = 5) -> DataFrame:
    """``docs`` without the contaminated rows, whatever their ids."""
    rows, row = tables.numbered(docs)
    bad = (contamination(rows, benchmark, window, least_percent, id_col=row)
           .where("contaminated").select(F.col("doc_id").alias(row)))
    return rows.join(bad, row, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and items of the benchmark found in every document of the corpus."""
    found = contamination(tables.read(spark, tables_dir, "documents"), tables.read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
