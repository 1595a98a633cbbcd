"""Model jobs: demand model (random and time hold-outs), predictions, attribution, revenue model.

Fitted pipelines are saved under the shared folder, keyed by the input folder,
and reused by later jobs on the same input.
"""

from __future__ import annotations

import hashlib
import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS
from kilowatt.functions.exprs import epoch_micros
from kilowatt.operators import models as M
from kilowatt.operators.attribution import tree_shapley
from kilowatt.operators.tallies import distinct_value_at, value_tallies
from kilowatt.plans.panel import load_panel
from kilowatt.plans.sessions import load_processed_sessions
from kilowatt.sources.sinks import shared_dir, work_path, write_table


def _model_path(spark: SparkSession, kind: str, base_dir: str) -> str:
    tag = hashlib.sha1(os.path.abspath(base_dir).encode()).hexdigest()[:12]
    return work_path(spark, "models", f"{kind}-{tag}")


def demand_split(panel: DataFrame, seed: int = DEFAULTS.seed) -> DataFrame:
    """Complete panel rows with a seeded 20% hold-out flag keyed by (gridID, timestamp_idx)."""
    rows = M.complete_rows(panel, M.DEMAND_FEATURES, M.DEMAND_TARGET)
    return rows.withColumn("_test", M.holdout_flag([F.col("gridID"), F.col("timestamp_idx")], seed))


def _demand_model(spark, base_dir, split=None):
    split = split if split is not None else demand_split(load_panel(spark, base_dir))
    train = split.where(~F.col("_test"))
    return M.fit_or_load(train, M.DEMAND_FEATURES, M.DEMAND_TARGET, M.DEMAND_TREES, _model_path(spark, "demand", base_dir))


def demand_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit (or reuse) the utilisation model and report hold-out RMSE, MAE and R^2; metrics are written."""
    split = demand_split(load_panel(spark, base_dir)).persist()
    model = _demand_model(spark, base_dir, split)
    test = split.where(F.col("_test"))
    metrics = M.regression_metrics(model.transform(test), M.DEMAND_TARGET, 4)
    counts = split.agg(F.count_if(~F.col("_test")).alias("train_rows"), F.count_if(F.col("_test")).alias("test_rows"))
    out = metrics.select("*", counts.select(F.struct("train_rows", "test_rows")).scalar().alias("_c")).select(
        "rmse", "mae", "r2", F.col("_c.train_rows").cast("long").alias("train_rows"), F.col("_c.test_rows").cast("long").alias("test_rows")
    )
    path = work_path(spark, "metrics", "demand_model", fresh=True)
    write_table(out.coalesce(1), path)
    split.unpersist()
    return spark.read.parquet(path)


def demand_forecast_time_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Utilisation model scored on the last fifth of time, against a per-district mean baseline."""
    rows = M.complete_rows(load_panel(spark, base_dir), M.DEMAND_FEATURES, M.DEMAND_TARGET)
    split = rows.withColumn("_test", M.last_share_of_time(rows)).persist()
    train, test = split.where(~F.col("_test")), split.where(F.col("_test"))
    model = M.fit_or_load(train, M.DEMAND_FEATURES, M.DEMAND_TARGET, M.DEMAND_TREES, _model_path(spark, "demand-time", base_dir))
    metrics = M.regression_metrics(model.transform(test), M.DEMAND_TARGET, 4)
    district = train.groupBy("gridID").agg(F.avg(M.DEMAND_TARGET).alias("_dm"))
    overall = train.agg(F.avg(M.DEMAND_TARGET).alias("m")).select("m").scalar()
    base = test.join(district, "gridID", "left").withColumn("prediction", F.coalesce("_dm", overall))
    base_rmse = M.regression_metrics(base, M.DEMAND_TARGET, 4).select(F.col("rmse").alias("baseline_rmse"))
    counts = split.agg(F.count_if(~F.col("_test")).alias("train_rows"), F.count_if(F.col("_test")).alias("test_rows"))
    stats = F.struct(base_rmse.select("baseline_rmse").scalar().alias("b"), counts.select(F.struct("train_rows", "test_rows")).scalar().alias("c"))
    out = metrics.withColumn("_s", stats).select(
        "rmse", "mae", "r2", F.col("_s.b").alias("baseline_rmse"),
        F.col("_s.c.train_rows").cast("long").alias("train_rows"), F.col("_s.c.test_rows").cast("long").alias("test_rows"),
    )
    result = out.collect()
    split.unpersist()
    return spark.createDataFrame(result, out.schema)


def predicted_utilization(panel: DataFrame, model) -> DataFrame:
    """Every complete panel row scored by the utilisation model and flagged."""
    rows = M.complete_rows(panel, M.DEMAND_FEATURES, M.DEMAND_TARGET)
    return M.scored_flags(model.transform(rows)).select(
        "gridID", "timestamp", "charger_util_rate", "predicted_util", "congestion_prob", "discount_prob"
    )


def demand_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every complete panel row scored and flagged; predictions are written."""
    path = work_path(spark, "predictions", "demand", fresh=True)
    write_table(predicted_utilization(load_panel(spark, base_dir), _demand_model(spark, base_dir)), path)
    return spark.read.parquet(path)


def feature_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute Shapley value per demand feature over all hold-out rows (all training rows as background)."""
    split = demand_split(load_panel(spark, base_dir)).select("gridID", "timestamp_idx", *M.DEMAND_FEATURES, M.DEMAND_TARGET, "_test").persist()
    model = _demand_model(spark, base_dir, split)
    seen = M.as_seen_by_trees(model, split, M.DEMAND_FEATURES)
    # Every task first prepares all trees, so that many small ones would mostly do that.
    held, train = (M.on_few_partitions(seen.where(rows)) for rows in (F.col("_test"), ~F.col("_test")))
    out = M.mean_abs_attribution(tree_shapley(model, held, train, M.DEMAND_FEATURES, "gridID"), M.DEMAND_FEATURES)
    path = work_path(spark, "feature_importance", fresh=True)
    write_table(out.coalesce(1), path)
    split.unpersist()
    return spark.read.parquet(path)


def _model_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the revenue model reads of the processed sessions, checkpointed.

    Filters on the derived columns then read stored values. Otherwise Spark repeats
    the columns' formulas in them, until their generated code is too long to compile.
    """
    shared_dir(spark)
    columns = ["sessionID", "connectionTime", M.REVENUE_TARGET, *M.REVENUE_FEATURES]
    return load_processed_sessions(spark, base_dir).select(*columns).checkpoint()


def revenue_split(sessions: DataFrame, seed: int = DEFAULTS.seed):
    """Complete sessions with a 20% hold-out flag keyed by sessionID; features are those present."""
    feats = [f for f in M.REVENUE_FEATURES if f in sessions.columns]
    rows = M.complete_rows(sessions, feats, M.REVENUE_TARGET)
    return rows.withColumn("_test", M.holdout_flag([F.col("sessionID")], seed)), feats


def _revenue_model(spark, base_dir, split=None, feats=None):
    if split is None:
        split, feats = revenue_split(_model_sessions(spark, base_dir))
    return M.fit_or_load(split.where(~F.col("_test")), feats, M.REVENUE_TARGET, M.REVENUE_TREES, _model_path(spark, "revenue", base_dir))


def revenue_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit (or reuse) the session revenue model; hold-out RMSE (2 places) and R^2 (4 places)."""
    split, feats = revenue_split(_model_sessions(spark, base_dir))
    split = split.persist()
    model = _revenue_model(spark, base_dir, split, feats)
    m = M.regression_metrics(model.transform(split.where(F.col("_test"))), M.REVENUE_TARGET, 6)
    counts = split.agg(F.count_if(~F.col("_test")).alias("train_rows"), F.count_if(F.col("_test")).alias("test_rows"))
    out = m.withColumn("_c", counts.select(F.struct("train_rows", "test_rows")).scalar()).select(
        F.round("rmse", 2).alias("rmse"), F.round("r2", 4).alias("r2"),
        F.col("_c.train_rows").cast("long").alias("train_rows"), F.col("_c.test_rows").cast("long").alias("test_rows"),
    )
    result = out.collect()
    split.unpersist()
    return spark.createDataFrame(result, out.schema)


def revenue_model_time_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue model scored on the last fifth of connect times, beside the mean of each hour's training sessions.

    The three measures are NULL without training or held-out sessions.
    """
    rows, feats = revenue_split(_model_sessions(spark, base_dir))
    rows = rows.withColumn("_connected", epoch_micros("connectionTime"))
    times = value_tallies(rows.withColumn("_all", F.lit(0)), "_all", "_connected")
    distinct = times.count()
    first_held = distinct_value_at(times, "_connected", distinct - math.ceil(distinct / 5))
    held = F.col("_connected") >= F.lit(first_held)
    train, test = rows.where(~held), rows.where(held)
    n_train, n_test = train.count(), test.count()
    measures = (None, None, None)
    if n_train and n_test:
        model = M.fit_or_load(train, feats, M.REVENUE_TARGET, M.REVENUE_TREES, _model_path(spark, "revenue-time", base_dir))
        scored = M.regression_metrics(model.transform(test), M.REVENUE_TARGET, 6).first()
        of_hour = train.groupBy("hour").agg(F.avg(M.REVENUE_TARGET).alias("_mean"))
        overall = train.agg(F.avg(M.REVENUE_TARGET)).first()[0]
        guessed = test.join(of_hour, "hour", "left").withColumn("prediction", F.coalesce("_mean", F.lit(overall)))
        plain = M.regression_metrics(guessed, M.REVENUE_TARGET, 6).first()
        measures = (round(scored.rmse, 2), None if scored.r2 is None else round(scored.r2, 4), round(plain.rmse, 2))
    return spark.createDataFrame([(*measures, n_train, n_test)], "rmse double, r2 double, baseline_rmse double, train_rows long, test_rows long")


def revenue_by_hour(sessions: DataFrame, model) -> DataFrame:
    """Mean predicted revenue of scored sessions per connect hour."""
    return model.transform(sessions).groupBy("hour").agg(
        F.avg("prediction").alias("predicted_revenue"), F.count(F.lit(1)).alias("sessions")
    )


def hourly_predicted_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean predicted session revenue per connect hour, stored as the pricing revenue table."""
    split, feats = revenue_split(_model_sessions(spark, base_dir))
    path = work_path(spark, "hourly_revenue", fresh=True)
    write_table(revenue_by_hour(split, _revenue_model(spark, base_dir, split, feats)).coalesce(1), path)
    return spark.read.parquet(path)


def model_signals(spark: SparkSession, base_dir: str, panel: DataFrame, sessions: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Predictions and hourly revenue of both trained models, stored under ``out_dir`` for a pricing run.

    Models are fitted on first use and then loaded. ``panel`` and ``sessions`` are the tables made from ``base_dir``.
    """
    demand = _demand_model(spark, base_dir, demand_split(panel))
    split, feats = revenue_split(sessions)
    tables = {
        "predictions": predicted_utilization(panel, demand),
        "hourly_revenue": revenue_by_hour(split, _revenue_model(spark, base_dir, split, feats)).coalesce(1),
    }
    for name, table in tables.items():
        write_table(table, os.path.join(out_dir, name))
    return tuple(spark.read.parquet(os.path.join(out_dir, name)) for name in tables)
