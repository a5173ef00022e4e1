"""Sharding by vector bin packing: bytes, tokens and rows are balanced together.

Rows of equal text are one group and stay in one shard, except a group larger
than a shard, which is sliced.  Groups are placed from large to small, each in
the shard whose residual capacity has the highest dot product with its size.
The few large groups are placed first; then the others, in independent buckets,
each against its share of the room that is left.  The smallest groups, with a
tenth of the bytes, level the bytes alone, so that these come out near equal
even where one text has many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heliocast.llm import tables

SIZES = ("bytes", "tokens", "rows")
# A group with this share of any total is large: there are at most 3,000 of them, and the slices of huge ones.
LARGE_SHARE = 0.001
SLICES = 256
LEVELLING_SHARE = 0.1
BUCKET_GROUPS = 20_000
BUCKET_ROWS = 200_000


def place(sizes: np.ndarray, room: np.ndarray, levelling: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Shard of each group, and the room left; both arguments are in shares of a shard's capacity.

    The last groups, with the share ``levelling`` of all bytes, go by the room for bytes.
    """
    room, shards = room.copy(), np.zeros(len(sizes), np.int32)
    order = np.argsort(-sizes.sum(axis=1), kind="stable")
    weights = sizes.copy()
    last = order[np.cumsum(sizes[order[::-1], 0])[::-1] <= levelling * sizes[:, 0].sum()]
    weights[last, 1:] = 0
    for i in order:
        shards[i] = (room @ weights[i]).argmax()
        room[shards[i]] -= sizes[i]
    return shards, room


def _measured(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("bytes"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("tokens"), F.lit(1).cast("bigint").alias("rows"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in SIZES])


def _any_share(total: Sequence[float], share: float) -> str:
    return " or ".join(f"{c} > {t * share!r}" for c, t in zip(SIZES, total))


def _numbered(rows: DataFrame, n_rows: int) -> DataFrame:
    """A gapless ``slot`` from 0 in every shard, counted in buckets of bounded size."""
    n_buckets = n_rows // BUCKET_ROWS + 1
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)))
    counts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("shard", "bucket").orderBy("doc_id")
    return (rows.withColumn("place", F.row_number().over(within) - 1).join(before, ["shard", "bucket"])
            .withColumn("slot", (F.col("before") + F.col("place")).cast("bigint")))


def balanced_shards(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, bytes, tokens, text_crc32, shard, slot)`` for every row.

    A row's bytes are those of its text and one more; null is like an empty text.
    Repeated rows are rows like others.  No rows give no shards.
    """
    rows = tables.stored(_measured(docs, id_col, text_col), "sizes")
    groups = tables.stored(_sums(rows, "text_hash"), "groups")
    total = [float(x or 0) for x in groups.agg(*[F.sum(c) for c in SIZES]).first()]
    capacity = np.maximum(np.array(total), 1) / n_shards

    # More than a shard's capacity: at most one such group per shard and kind of size.
    huge = groups.where(_any_share(total, 1 / n_shards)).select("text_hash", F.lit(True).alias("huge"))
    rows = (rows.join(F.broadcast(huge), "text_hash", "left")
            .withColumn("slice", F.when(F.col("huge"), F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int")).otherwise(0))
            .drop("huge"))
    sliced = _sums(rows.join(F.broadcast(huge), "text_hash", "left_semi"), "text_hash", "slice")
    whole = groups.join(F.broadcast(huge), "text_hash", "left_anti").withColumn("slice", F.lit(0))
    is_large = _any_share(total, LARGE_SHARE)
    first = whole.where(is_large).unionByName(sliced).orderBy("text_hash", "slice").toPandas()
    shards, room = place(first[list(SIZES)].to_numpy(float) / capacity, np.ones((n_shards, len(SIZES))))
    placed = docs.sparkSession.createDataFrame(
        [(int(h), int(s), int(x)) for h, s, x in zip(first["text_hash"], first["slice"], shards)],
        "text_hash bigint, slice int, shard int")

    n_groups = groups.count()
    n_buckets = n_groups // BUCKET_GROUPS + 1

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        sizes = group[list(SIZES)].to_numpy(float) / capacity
        share = sizes.sum(axis=0) / np.maximum(room.sum(axis=0), 1e-12)
        return group[["text_hash"]].assign(shard=place(sizes, room * share, LEVELLING_SHARE)[0])

    small = (whole.where(f"not ({is_large})").groupBy(F.pmod(F.xxhash64("text_hash"), F.lit(n_buckets)))
             .applyInPandas(pack, "text_hash bigint, shard int"))
    rows = rows.join(F.broadcast(placed), ["text_hash", "slice"], "left")
    columns = ["doc_id", "bytes", "tokens", "text_crc32", "shard"]
    rest = rows.where("shard is null").drop("shard").join(small, "text_hash")
    found = tables.stored(rows.where("shard is not null").select(*columns).union(rest.select(*columns)), "shards")
    return _numbered(found, int(total[2])).select(*columns, "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in the corpus, with eight shards of near equal size."""
    found = balanced_shards(tables.read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.col("bytes").alias("size"), "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "tokens")
