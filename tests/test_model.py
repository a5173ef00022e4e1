"""Laws of the model steps: seeded randomness, fit quality, stopping, bounds."""

import inspect
import math

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from heliocast.constants import SOLAR_RADIATION, WEATHER_PARAMS
from heliocast.operators import model as ML
from heliocast.plans import forecast as PF
from heliocast.plans import model as PM


@pytest.fixture(scope="module")
def keyed(spark):
    n = 20000
    return (spark.range(n)
                 .select(F.concat(F.lit("GVIE"), F.lpad((F.col("id") % 7).cast("string"), 4, "0")).alias("gtp"),
                         (F.lit("2024-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("id"))
                          ).alias("datetime_msc")))


@pytest.fixture(scope="module")
def planted(spark):
    """A made-up fleet whose output follows radiation, cloud and capacity."""
    rows = spark.range(3000).select(
        F.concat(F.lit("GVIE"), F.lpad((F.col("id") % 5).cast("string"), 4, "0")).alias("gtp"),
        (F.lit("2024-01-01").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("id"))).alias("datetime_msc"),
        ((F.col("id") % 5) + 10001).cast("int").alias("site_code"),
        (F.col("id") % 24).cast("int").alias("hour"), F.lit(6).alias("month"),
        (1000.0 + 200.0 * (F.col("id") % 5)).alias("def_power"),
        F.rand(3).alias("_rad"), F.rand(4).alias("_cloud"))
    for p in WEATHER_PARAMS:
        rows = rows.withColumn(p, F.rand(hash(p) % 1000))
    rows = (rows.withColumn(SOLAR_RADIATION, F.col("_rad") * 3.0e6)
                .withColumn("HRES_TCC_FRCST_GEOOBJ", F.col("_cloud"))
                .withColumn("label", F.col("def_power") * F.col("_rad") * (1 - F.col("_cloud"))))
    return ML.assemble(rows.drop("_rad", "_cloud")).cache()


def test_holdout_split_share_and_repeatability(keyed):
    n = keyed.count()
    a = ML.holdout_split(keyed, seed=11)
    train = a.where("fold = 'train'").count()
    assert abs(train - 0.8 * n) <= 4 * math.sqrt(n * 0.16)
    b = ML.holdout_split(keyed.repartition(5).orderBy(F.rand(1)), seed=11)
    assert a.exceptAll(b).isEmpty()
    c = ML.holdout_split(keyed, seed=12)
    assert not a.exceptAll(c).isEmpty()


def test_bootstrap_weights_laws(keyed):
    n = keyed.count()
    w = ML.bootstrap_weights(keyed, seed=5, bags=3)
    stats = {r.bag: r for r in w.groupBy("bag").agg(
        F.sum("weight").alias("total"), F.avg((F.col("weight") == 0).cast("double")).alias("zero"),
        F.min("weight").alias("low")).collect()}
    assert sorted(stats) == [1, 2, 3]
    for s in stats.values():
        assert s.low >= 0
        assert abs(s.total - n) <= 4 * math.sqrt(n)
        assert abs(s.zero - math.exp(-1)) <= 4 * math.sqrt(0.23 / n)
    again = ML.bootstrap_weights(keyed.repartition(3), seed=5, bags=3)
    assert w.exceptAll(again).isEmpty()
    pairs = w.groupBy("gtp", "datetime_msc").agg(F.corr(F.col("bag"), F.col("weight")).alias("c"))
    assert pairs.count() == n


def test_boosted_fit_beats_the_mean_and_repeats(planted):
    cfg = ML.BoostConfig(n_trees=8, learning_rate=0.2)
    m1, m2 = ML.fit_boosted(planted, cfg), ML.fit_boosted(planted, cfg)
    p1 = m1.transform(planted).select("gtp", "datetime_msc", "label", "prediction")
    p2 = m2.transform(planted).select("gtp", "datetime_msc", "label", "prediction")
    assert p1.exceptAll(p2).isEmpty()
    stats = p1.agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("rmse"),
                   F.stddev_pop("label").alias("sd")).first()
    assert stats.rmse < 0.6 * stats.sd


def test_bagged_prediction_is_mean_of_bags(planted):
    models = ML.fit_bagged(planted, ML.BoostConfig(n_trees=3, learning_rate=0.2), seed=9, bags=3)
    assert len(models) == 3
    mean = ML.predict(models, planted).select("prediction").collect()
    each = [m.setPredictionCol(f"p{i}").transform(planted).select(f"p{i}").collect()
            for i, m in enumerate(models)]
    for j in (0, 10, 100):
        assert mean[j][0] == pytest.approx(sum(e[j][0] for e in each) / 3)


def test_early_stopping_laws(planted):
    rows = ML.holdout_split(planted, 3)
    train, valid = rows.where("fold = 'train'"), rows.where("fold = 'valid'")
    model, curve, best = ML.early_stopped(train, valid, ML.BoostConfig(learning_rate=0.6), 25, 3)
    assert 1 <= best <= len(curve) <= 25
    assert curve[best - 1] == min(curve)
    assert curve.index(min(curve)) == best - 1
    assert len(curve) == 25 or len(curve) == best + 3
    full = ML.validation_curve(model, valid)
    assert full[:len(curve)] == pytest.approx(curve)


def test_boosting_ends_before_its_limit(planted):
    rows = ML.holdout_split(planted, 3)
    train, valid = rows.where("fold = 'train'"), rows.where("fold = 'valid'")
    model, curve, best = ML.early_stopped(train, valid, ML.BoostConfig(learning_rate=1.6), 5000, 3)
    assert len(curve) == best + 3
    assert model.getNumTrees < 5000


def test_stopping_round():
    assert ML.stopping_round([5.0, 4.0, 4.0, 4.5], 2) == (2, 4)
    assert ML.stopping_round([5.0, 4.0, 3.0], 2) == (3, None)


def test_fits_do_not_depend_on_shuffle_partitions(spark):
    settings = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = {name: spark.conf.get(name) for name in settings}
    found = []
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions in ("5", "16"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            rows = PM.fit_bagged(spark, data_dir("sf0.1"), n_trees=3)
            found.append(sorted(map(tuple, rows.collect())))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert found[0] and found[0] == found[1]


def test_large_frames_get_larger_partitions(spark):
    rows = spark.range(300_000).select(F.col("id").alias("gtp"), F.lit(0).alias("datetime_msc"), F.rand(1).alias("x"))
    frame = ML.feature_frame(rows, ("x",))
    assert frame.rdd.getNumPartitions() == ML.FEW_PARTITIONS and frame.count() == 300_000
    frame.unpersist()
    assert [ML.partition_count(n) for n in (0, 20_000, 20_001, 2_400_000, 4_800_000)] == [1, 1, 2, 12, 24]


def test_training_lookback_reaches_the_model(spark):
    d = data_dir("sf0.1")
    short = PM.bagged_predictions(spark, d, n_trees=2, days=10).select("gtp", "datetime_msc", "prediction")
    full = PM.bagged_predictions(spark, d, n_trees=2).select("gtp", "datetime_msc", "prediction")
    assert not short.exceptAll(full).isEmpty()


def test_split_counts_total_internal_nodes(spark, planted, scratch):
    models = ML.fit_bagged(planted, ML.BoostConfig(n_trees=3, learning_rate=0.2), seed=2, bags=2)
    paths = []
    for i, m in enumerate(models):
        m.write().overwrite().save(f"{scratch}/m{i}")
        paths.append(f"{scratch}/m{i}")
    counts = ML.split_counts(spark, paths).collect()
    assert len(counts) == 50 and all(c.splits >= 0 for c in counts)
    internal = sum((t.numNodes - 1) // 2 for m in models for t in m.trees)
    assert sum(c.splits for c in counts) == internal


def test_day_ahead_forecast_bounds(spark, scratch):
    d = data_dir("sf0.01")
    rows = PM.day_ahead_forecast(spark, d, n_trees=3, forecast_table=f"{scratch}/forecast")
    ceil = PF.forecast_ceiling(spark, d).select("gtp", F.col("datetime_msc").alias("dt"), "ceiling")
    cap = PF.prepare_scoring_set(spark, d).select("gtp", F.col("datetime_msc").alias("dt"), "def_power")
    joined = rows.join(ceil, ["gtp", "dt"]).join(cap, ["gtp", "dt"])
    assert joined.count() == rows.count() == PF.prepare_scoring_set(spark, d).count()
    assert joined.where((F.col("ceiling") == 0) & (F.col("value") != 0)).isEmpty()
    assert joined.where(F.col("value") > F.col("ceiling") + 1e-9).isEmpty()
    assert joined.where(F.col("value") > F.col("def_power") + 1e-9).isEmpty()
    assert spark.read.parquet(f"{scratch}/forecast").count() == rows.count()


def test_as_of_view_hides_later_rows(spark):
    import datetime as dt

    from heliocast.sources.tables import Tables

    past = dt.datetime(2024, 6, 8, 10)
    t = Tables(spark, data_dir("sf0.1"), as_of=past)
    assert t.weather().where(F.col("loadtime") > F.lit(past)).isEmpty()
    assert t.read("point_mains").where(F.col("DT") > F.lit(past)).isEmpty()
    assert t.read("sites").count() == Tables(spark, data_dir("sf0.1")).read("sites").count()


def test_backtest_error_laws(spark):
    rows = PM.forecast_backtest(spark, data_dir("sf0.1"), n_trees=3).collect()
    assert rows
    for r in rows:
        assert 1 <= r.n <= 25
        assert r.rmse + 1e-9 >= r.mae >= abs(r.bias) - 1e-9


def test_fit_on_the_tables_beats_the_mean_label(spark):
    from heliocast.plans import datasets as PD

    rows = ML.assemble(PD.model_inputs(spark, data_dir("sf0.1"))).cache()
    model = ML.fit_boosted(rows, ML.BoostConfig(n_trees=PM.DEFAULT_TREES))
    stats = model.transform(rows).agg(
        F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("rmse"),
        F.stddev_pop("label").alias("mean_rmse")).first()
    assert stats.rmse < stats.mean_rmse
    rows.unpersist()
