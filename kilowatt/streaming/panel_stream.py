"""Hourly district utilisation and tariffs maintained from the telemetry stream.

The four metric tables are read as file streams and unioned with a metric
tag. Each micro-batch appends its cells to a raw cell store partitioned by
date (repeats are harmless: cells are collapsed when read) and recomputes
only the (district, date, hour) groups it touched, from all stored cells of
those hours. Results go to a folder per batch id, replaced on replay; the
current table is each group's latest row. A late cell therefore updates its
hour, and a repeated one changes nothing. The query restarts from its
checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS, Settings
from kilowatt.functions.exprs import util_bin
from kilowatt.operators import panel as P
from kilowatt.operators import tariffs as T
from kilowatt.sources.schemas import METRIC_CELLS, METRICS
from kilowatt.sources.sinks import write_table


def hourly_groups(panel: DataFrame) -> DataFrame:
    """Per (gridID, date, hour): cells, mean utilisation, congested cells, total volume."""
    return panel.groupBy("gridID", "date", "hour").agg(
        F.count(F.lit(1)).alias("cells"),
        F.avg("charger_util_rate").alias("mean_util"),
        F.count_if(F.col("is_congested") == 1).alias("congested_cells"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total_volume"),
    )


def hourly_tariff_rows(hourly: DataFrame, grids: DataFrame, hourly_revenue: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Greedy tariff under the initial policy and the rule tariff, per known district hour."""
    spark = hourly.sparkSession
    known = hourly.join(grids.select(F.col("grid").alias("gridID")).distinct(), "gridID", "left_semi")
    greedy = F.broadcast(T.greedy_policy(T.initial_policy(spark, s)))
    priced = known.withColumn("util_bin", util_bin("mean_util")).join(greedy, "util_bin", "left")
    ruled = T.rule_tariffs(priced.withColumn("mean_predicted_util", F.col("mean_util")), hourly_revenue, s)
    return ruled.select(
        "gridID", "date", "hour", "mean_util", "util_bin", F.col("greedy_tariff").cast("double").alias("bandit_tariff_kwh"),
        "pricing_action", "rule_tariff_kwh",
    )


def run_panel_stream(
    spark: SparkSession,
    source_dir: str,
    calendar: DataFrame,
    grids: DataFrame,
    root: str,
    hourly_revenue: DataFrame | None = None,
    files_per_batch: int | None = 1,
    s: Settings = DEFAULTS,
) -> str:
    """Run the telemetry stream over ``source_dir/<metric>/`` until all files are read.

    Writes ``hourly`` (and ``tariffs`` when ``hourly_revenue`` is given) per batch under ``root``.
    A batch takes ``files_per_batch`` files of each metric, or with None all that have arrived.
    """
    write_table(P.tick_index(calendar), os.path.join(root, "ticks"))
    ticks = spark.read.parquet(os.path.join(root, "ticks"))
    hours = ticks.select("timestamp_idx", F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour"))
    if hourly_revenue is not None:
        # Every batch prices with these few rows, so they are worked out once.
        hourly_revenue = hourly_revenue.persist()
    limit = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    streams = [
        spark.readStream.schema(METRIC_CELLS).options(**limit).parquet(os.path.join(source_dir, m)).withColumn("metric", F.lit(m))
        for m in METRICS
    ]
    cells = streams[0]
    for other in streams[1:]:
        cells = cells.unionByName(other)
    store = os.path.join(root, "cells")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Spark fits the number of tasks to the data in ordinary jobs only, so all steps read the batch from storage.
        arrived = os.path.join(root, "arrived", f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(arrived)
        dated = spark.read.parquet(arrived).join(F.broadcast(hours), F.col("tick") == F.col("timestamp_idx"), "left").drop("timestamp_idx")
        write_table(dated, store, partition_by=["date"], mode="append")
        touched = dated.select("grid", "date", "hour").distinct()
        everything = spark.read.parquet(store)
        # The join by date reads the touched dates only; cells of ticks outside the calendar have none.
        stored = everything.join(F.broadcast(touched.select("date").distinct()), "date", "left_semi").unionByName(everything.where("date is null"))
        same_hour = F.col("c.grid").eqNullSafe(F.col("t.grid")) & F.col("c.date").eqNullSafe(F.col("t.date")) & F.col("c.hour").eqNullSafe(F.col("t.hour"))
        stored = stored.alias("c").join(touched.alias("t"), same_hour, "left_semi")
        metrics = {m: stored.where(F.col("metric") == m).select("tick", "grid", "value") for m in METRICS}
        panel = P.panel_features(P.align_cells(metrics, ticks, grids), s)
        hourly = hourly_groups(panel)
        hourly.write.mode("overwrite").parquet(os.path.join(root, "hourly", f"batch_id={batch_id}"))
        if hourly_revenue is not None:
            rows = hourly_tariff_rows(spark.read.parquet(os.path.join(root, "hourly", f"batch_id={batch_id}")), grids, hourly_revenue, s)
            rows.write.mode("overwrite").parquet(os.path.join(root, "tariffs", f"batch_id={batch_id}"))

    query = (
        cells.writeStream.foreachBatch(sink)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if hourly_revenue is not None:
        hourly_revenue.unpersist()
    return root


def _latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    rows = spark.read.parquet(path)
    vals = [c for c in rows.columns if c not in keys + ["batch_id"]]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*vals), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in vals])


def hourly_utilization(spark: SparkSession, root: str) -> DataFrame:
    """The current hourly table: each (gridID, date, hour)'s latest recomputation."""
    return _latest(spark, os.path.join(root, "hourly"), ["gridID", "date", "hour"]).select(
        "gridID", "date", "hour", F.col("cells").cast("long"), "mean_util", F.col("congested_cells").cast("long"), "total_volume"
    )


def hourly_tariffs(spark: SparkSession, root: str) -> DataFrame:
    """The current tariff per known district hour."""
    return _latest(spark, os.path.join(root, "tariffs"), ["gridID", "date", "hour"])
