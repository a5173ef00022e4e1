"""Near-duplicate documents by SimHash distance, found with the general pigeonhole principle.

Fingerprints link when at most ``max_distance`` of their 64 bits differ.  The
bits are divided into parts.  If part ``i`` may differ in ``r[i]`` bits and the
``r[i] + 1`` sum to ``max_distance + 1``, any linked pair stays within ``r[i]``
in some part, so it agrees on that part less some ``r[i]`` of its bits: those
masks are the join keys.  Correlated bits share a part, which leaves the parts
independent of each other, and a dynamic programme picks the number of parts and
the ``r[i]`` with the fewest estimated probes and candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.llm import tables
from heliocast.llm.arrow_text import text_blocks
from heliocast.llm.components import components
from heliocast.llm.simhash import fingerprints
from heliocast.sources.sinks import materialize

BITS = 64
# A probe is written, shuffled and sorted; a candidate is one comparison inside a join.
PROBE_COST = 40
LARGEST_RADIUS = 2


def fingerprint_documents(docs: DataFrame, shingle: int = 3, seed: int = 42,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every row, the fingerprint as a signed 64-bit number."""
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in text_blocks(batches):
            prints = fingerprints(data, bounds, shingle, seed).view(np.int64)
            yield pa.record_batch([rows.column("doc_id"), pa.array(prints)], ["doc_id", "fingerprint"])

    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, fingerprint bigint")


def bit_correlations(prints: DataFrame) -> np.ndarray:
    """Absolute correlation of each pair of bits over all fingerprints: 64 x 64 sums reach the driver."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        together = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            bits = np.hstack([bits, np.ones((len(bits), 1), np.uint8)]).astype(np.float32)
            together += bits.T @ bits
        yield pa.record_batch([pa.array(np.arange(together.size)), pa.array(together.ravel())], ["cell", "n"])

    sums = prints.select("fingerprint").mapInArrow(run, "cell bigint, n double").groupBy("cell").agg(F.sum("n"))
    together = np.zeros((BITS + 1) ** 2)
    for cell, n in sums.collect():
        together[cell] = n
    together = together.reshape(BITS + 1, BITS + 1) / max(together[-1], 1)
    mean = together[-1, :-1]
    deviation = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return np.abs((together[:-1, :-1] - np.outer(mean, mean)) / np.outer(deviation, deviation))


def correlated_parts(correlation: np.ndarray, n_parts: int) -> list[list[int]]:
    """All bits in parts of near equal width, each grown by the bit most correlated with it."""
    free, parts = set(range(len(correlation))), []
    for i in range(n_parts):
        part = [max(sorted(free), key=lambda b: correlation[b, sorted(free)].sum())]
        free.remove(part[0])
        while len(part) < len(correlation) * (i + 1) // n_parts - len(correlation) * i // n_parts:
            part.append(max(sorted(free), key=lambda b: correlation[b, part].sum()))
            free.remove(part[-1])
        parts.append(sorted(part))
    return parts


def _mask(bits: Iterable[int]) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >> 63 else value


def _keyed(prints: DataFrame, masks: Sequence[int]) -> DataFrame:
    keys = F.array(*[F.struct(F.lit(i).alias("probe"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
                     for i, m in enumerate(masks)])
    return prints.withColumn("at", F.explode(keys)).select("at.probe", "at.key", *prints.columns)


def equal_pairs(prints: DataFrame, masks: Sequence[int]) -> list[float]:
    """For each mask, how many pairs of fingerprints agree on it."""
    sizes = _keyed(prints.select("fingerprint"), masks).groupBy("probe", "key").agg(F.count("*").cast("double").alias("n"))
    found = dict(sizes.groupBy("probe").agg(F.sum(F.expr("n * (n - 1) / 2"))).collect())
    return [found.get(i, 0.0) for i in range(len(masks))]


def allocate(costs: Sequence[Sequence[float]], total: int) -> tuple[float, list[int]]:
    """Least cost of ``total`` units over the parts, where ``costs[i][k]`` is that of k units in part i."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for units, more in enumerate(options[:total - used + 1]):
                found = (cost + more, [*chosen, units])
                if used + units not in reached or found < reached[used + units]:
                    reached[used + units] = found
        best = reached
    return best.get(total, (float("inf"), []))


def probe_masks(prints: DataFrame, max_distance: int) -> list[int]:
    """The masks on one of which any two fingerprints within ``max_distance`` agree."""
    correlation = bit_correlations(prints)
    n_prints = prints.count()
    divisions = [correlated_parts(correlation, n) for n in range(1, max_distance + 2)]
    collisions = iter(equal_pairs(prints, [_mask(part) for parts in divisions for part in parts]))
    best: tuple[float, list[int]] = (float("inf"), [])
    for parts in divisions:
        costs = []
        for part in parts:
            equal = next(collisions)
            # Leaving out r bits that are set half the time makes 2**r times the pairs agree.
            costs.append([0.0] + [comb(len(part), r) * (PROBE_COST * n_prints + equal * 2 ** r)
                                  for r in range(LARGEST_RADIUS + 1)])
        cost, units = allocate(costs, max_distance + 1)
        if cost < best[0]:
            best = cost, [_mask(set(part) - set(left_out)) for part, n in zip(parts, units) if n
                          for left_out in combinations(part, n - 1)]
    return best[1]


def linked_fingerprints(prints: DataFrame, max_distance: int) -> DataFrame:
    """``(a, b)``: ids of distinct fingerprints at most ``max_distance`` bits apart, each pair once.

    ``prints`` has a column ``id`` and one row per fingerprint.
    """
    keyed = _keyed(prints, probe_masks(prints, max_distance))
    a, b = keyed.alias("a"), keyed.alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_distance
    same_key = (F.col("a.probe") == F.col("b.probe")) & (F.col("a.key") == F.col("b.key"))
    return (a.join(b, same_key & (F.col("a.fingerprint") < F.col("b.fingerprint")) & near)
            .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3, seed: int = 42,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    The component is the smallest id that links reach from the document, its
    own included.  Documents with equal fingerprints are one node of the graph,
    so a group of copies of any size adds no links.  Null and blank texts have
    fingerprint 0 and are linked like any others.  Repeated rows stay repeated;
    a null id never names a component unless all ids of the component are null.
    """
    prints = materialize(fingerprint_documents(docs, shingle, seed, id_col, text_col))
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    groups = components(linked_fingerprints(nodes, max_distance))
    named = (nodes.join(groups, nodes.id == groups.node, "left")
             .select("fingerprint", F.coalesce("component", "id").alias("component_id")))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 3, seed: int = 42) -> DataFrame:
    """``docs`` with one row, that of the smallest id, for each group of near duplicates.

    Of repeated ids one row is left; a null id is left only if the group has no other.
    """
    rows, row = tables.numbered(docs)
    keys = rows.select(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col(row).alias("row")).alias("doc_id"), "text")
    repeats = (near_duplicates(keys, shingle, max_distance, seed)
               .where("doc_id.row != component_id.row").select(F.col("doc_id.row").alias(row)))
    return rows.join(repeats, row, "left_anti").select(*[f"`{c}`" for c in docs.columns])


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document in the corpus."""
    found = near_duplicates(tables.read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
