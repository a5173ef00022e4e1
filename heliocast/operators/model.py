"""Boosted-tree models with MLlib: folds, bags, fits, curves and splits.

Randomness is derived from a hash of each row's key and a seed, so folds and
bootstrap weights repeat for a seed whatever the input order or partitioning.
Fits run as MLlib jobs over the cluster; only model metadata (a curve of
per-round errors, a handful of trial settings) ever reaches the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliocast.constants import DEFAULT_MODEL_PARAMS, WEATHER_PARAMS
from heliocast.sources.sinks import table_exists

FEATURES: tuple[str, ...] = ("site_code", *WEATHER_PARAMS, "month", "hour", "def_power")
# Stand-in for a missing feature inside the vector only; trees isolate it.
MISSING_FEATURE = -1.0e9
KEY = ("gtp", "datetime_msc")
_UNIT = float(2 ** 53)
# Rows of one partition of a feature frame: about 8 MB of features.
PARTITION_ROWS = 20_000
# Every round of boosting starts tasks for all partitions several times, and each of them sends its own histograms.
# Beyond this number of partitions they therefore grow, up to about 80 MB of features, before there are more.
FEW_PARTITIONS = 12
LARGE_PARTITION_ROWS = 200_000


def unit_hash(cols: Sequence[Column | str], *salt: int) -> Column:
    """A uniform number in [0, 1) from a row key and integer salts."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols] + [F.lit(s) for s in salt]
    return F.pmod(F.xxhash64(*parts), F.lit(2 ** 53)).cast("double") / F.lit(_UNIT)


def holdout_split(df: DataFrame, seed: int, share: float = 0.8, keys: Sequence[str] = KEY) -> DataFrame:
    """Adds ``fold``: 'train' with probability ``share``, else 'valid'."""
    return df.withColumn("fold", F.when(unit_hash(keys, seed, 0x5EED) < F.lit(share), F.lit("train"))
                                  .otherwise(F.lit("valid")))


def poisson_one(u: Column, top: int = 20) -> Column:
    """Inverse CDF of Poisson(1) at ``u``: how often a row is drawn.

    Drawing n rows with replacement from n gives each row a count that
    tends to Poisson(1); drawing the count per row keeps bagging a
    row-local operation with no shuffle or global sample.
    """
    cdf, term, expr = 0.0, math.exp(-1.0), None
    for k in range(top):
        cdf += term
        term /= k + 1
        expr = F.when(u < F.lit(cdf), F.lit(k)) if expr is None else expr.when(u < F.lit(cdf), F.lit(k))
    return expr.otherwise(F.lit(top))


def bootstrap_weights(df: DataFrame, seed: int, bags: int = 3, keys: Sequence[str] = KEY) -> DataFrame:
    """One row per input row and bag with its bootstrap count as ``weight``."""
    bag_ids = F.explode(F.sequence(F.lit(1), F.lit(bags))).alias("bag")
    return df.select("*", bag_ids).withColumn("weight", bag_weight(F.col("bag"), seed, keys))


def bag_weight(bag: Column, seed: int, keys: Sequence[str] = KEY) -> Column:
    """How often a row is drawn into ``bag``."""
    return poisson_one(unit_hash([*keys, bag], seed, 0xB0)).cast("int")


def assemble(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Adds the feature vector; missing values become a sentinel in it only."""
    filled = df.select("*", *[F.coalesce(F.col(c).cast("double"), F.lit(MISSING_FEATURE)).alias(f"_x_{c}")
                              for c in features])
    vec = VectorAssembler(inputCols=[f"_x_{c}" for c in features], outputCol="features")
    return vec.transform(filled).drop(*[f"_x_{c}" for c in features])


def partition_count(rows: int) -> int:
    """Partitions of a feature frame with so many rows."""
    return max(1, min(math.ceil(rows / PARTITION_ROWS), FEW_PARTITIONS), math.ceil(rows / LARGE_PARTITION_ROWS))


def feature_frame(df: DataFrame, features: Sequence[str] = FEATURES, keys: Sequence[str] = KEY) -> DataFrame:
    """Assembled rows, cached in a layout that only the rows themselves decide.

    MLlib samples rows partition by partition.  Rows are therefore dealt by
    key into as many partitions as their number asks for and sorted there, so
    a fit does not change with the session's shuffle settings.
    """
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    rows = assemble(source.repartition(partition_count(source.count()), *keys).sortWithinPartitions(*keys), features)
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    rows.count()
    source.unpersist()
    return rows


@dataclass
class BoostConfig:
    """Model settings in the usual boosting vocabulary, mapped onto MLlib.

    MLlib fits each tree to twice the residual under squared error, so the
    step size is half the learning rate for the same effective shrinkage.
    ``l1``/``l2`` leaf penalties have no MLlib counterpart and are recorded
    only.  ``min_child_weight`` becomes the minimum rows per node.
    """

    n_trees: int = 20
    learning_rate: float = DEFAULT_MODEL_PARAMS["learning_rate"]
    max_depth: int = DEFAULT_MODEL_PARAMS["max_depth"]
    subsample: float = DEFAULT_MODEL_PARAMS["subsample"]
    colsample_bytree: float = DEFAULT_MODEL_PARAMS["colsample_bytree"]
    min_child_weight: int = DEFAULT_MODEL_PARAMS["min_child_weight"]
    random_state: int = DEFAULT_MODEL_PARAMS["random_state"]
    max_bins: int = 64
    extra: dict = field(default_factory=dict)

    def estimator(self, weight_col: str | None = None, n_trees: int | None = None) -> GBTRegressor:
        est = GBTRegressor(
            featuresCol="features", labelCol="label", predictionCol="prediction",
            lossType="squared", maxIter=n_trees or self.n_trees, stepSize=self.learning_rate / 2.0,
            maxDepth=self.max_depth, subsamplingRate=self.subsample,
            featureSubsetStrategy=str(self.colsample_bytree), minInstancesPerNode=self.min_child_weight,
            maxBins=self.max_bins, seed=self.random_state)
        if weight_col:
            est = est.setWeightCol(weight_col)
        return est


def fit_boosted(train: DataFrame, config: BoostConfig, weight_col: str | None = None,
                n_trees: int | None = None) -> GBTRegressionModel:
    """One squared-error boosted-tree model on assembled rows."""
    return config.estimator(weight_col, n_trees).fit(train)


def predict(models: Sequence[GBTRegressionModel], rows: DataFrame, out: str = "prediction") -> DataFrame:
    """Mean prediction of the models, attached to each assembled row."""
    scored = rows
    names = []
    for i, m in enumerate(models):
        name = f"_pred_{i}"
        scored = m.setPredictionCol(name).transform(scored)
        names.append(name)
    mean = sum((F.col(n) for n in names[1:]), F.col(names[0])) / F.lit(float(len(names)))
    return scored.withColumn(out, mean).drop(*names)


def predict_by_site(fleet: Sequence[GBTRegressionModel], own: dict[str, list[GBTRegressionModel]], rows: DataFrame) -> DataFrame:
    """Mean prediction of the site's own models where ``own`` has any, else of the fleet's."""
    if not own:
        return predict(fleet, rows)
    parts = [predict(fleet, rows.where(~F.col("gtp").isin(*own)))]
    parts += [predict(models, rows.where(F.col("gtp") == F.lit(site))) for site, models in own.items()]
    return reduce(DataFrame.unionByName, parts)


def fit_bagged(rows: DataFrame, config: BoostConfig, seed: int, bags: int = 3,
               parallelism: int | None = None) -> list[GBTRegressionModel]:
    """One model per bag, each weighted by its bootstrap counts.

    Weighted rows replace materialised bootstrap samples: a zero weight
    drops a row from that bag, a count of k counts it k times.  The bags are
    independent, so their fits are submitted concurrently (as MLlib's own
    tuning does with ``parallelism``) and share the cluster's task slots.
    All of them read the caller's cached rows.
    """
    def fit(bag: int) -> GBTRegressionModel:
        weighted = rows.select("features", "label", bag_weight(F.lit(bag), seed).cast("double").alias("weight"))
        return fit_boosted(weighted.where(F.col("weight") > 0), config, "weight")

    with ThreadPoolExecutor(max_workers=parallelism or bags) as pool:
        return list(pool.map(fit, range(1, bags + 1)))


def save_models(models: Sequence[GBTRegressionModel], path: str) -> list[str]:
    """Save each bag's model in a folder of its own under ``path``."""
    paths = [f"{path}/bag-{i}" for i in range(1, len(models) + 1)]
    for model, place in zip(models, paths):
        model.save(place)
    return paths


def load_models(spark: SparkSession, path: str) -> list[GBTRegressionModel]:
    """The models saved under ``path``, in the order of their bags."""
    models: list[GBTRegressionModel] = []
    while table_exists(spark, f"{path}/bag-{len(models) + 1}"):
        models.append(GBTRegressionModel.load(f"{path}/bag-{len(models) + 1}"))
    return models


def validation_curve(model: GBTRegressionModel, valid: DataFrame) -> list[float]:
    """Validation RMSE after each round (distributed evaluation per round)."""
    return [math.sqrt(max(v, 0.0)) for v in model.evaluateEachIteration(valid, "squared")]


def early_stopped(train: DataFrame, valid: DataFrame, config: BoostConfig, rounds: int,
                  patience: int) -> tuple[GBTRegressionModel, list[float], int]:
    """Boosting with early stopping on validation RMSE.

    MLlib cannot extend a fit, so boosting starts with twice the patience in
    rounds and is repeated with twice as many until the validation curve has
    gone ``patience`` rounds without a new lowest value, or ``rounds`` are
    reached.  Returns the model, the curve up to the stopping round and the
    best round (1-based, earliest on ties).  Metrics of the model cut to the
    best round come from the per-round losses (see ``round_losses``), without
    refitting.
    """
    fitted = min(rounds, 2 * patience)
    while True:
        model = fit_boosted(train, config, n_trees=fitted)
        curve = validation_curve(model, valid)
        best, stop = stopping_round(curve, patience)
        if stop is not None or fitted == rounds:
            return model, curve[:stop], best
        fitted = min(rounds, 2 * fitted)


def stopping_round(curve: Sequence[float], patience: int) -> tuple[int, int | None]:
    """Best round so far, and the round at which patience ran out, if it did."""
    best = 0
    for i, v in enumerate(curve):
        if v < curve[best]:
            best = i
        if i - best >= patience:
            return best + 1, i + 1
    return best + 1, None


def round_losses(model: GBTRegressionModel, rows: DataFrame) -> list[float]:
    """Mean squared error of the ensemble cut after each round, on ``rows``."""
    return list(model.evaluateEachIteration(rows, "squared"))


def split_counts(spark: SparkSession, model_paths: Sequence[str],
                 features: Sequence[str] = FEATURES) -> DataFrame:
    """Number of tree nodes splitting on each feature, over saved models.

    Reads the node tables MLlib writes with each saved ensemble; internal
    nodes are those with a left child.
    """
    nodes = spark.read.parquet(*[f"{p}/data" for p in model_paths])
    internal = nodes.where(F.col("nodeData.leftChild") >= 0)
    counts = internal.groupBy(F.col("nodeData.split.featureIndex").alias("index")).agg(
        F.count(F.lit(1)).alias("splits"))
    names = spark.createDataFrame(list(enumerate(features)), "index int, feature string")
    return (names.join(counts, "index", "left")
                 .select("feature", F.coalesce("splits", F.lit(0)).cast("long").alias("splits")))
