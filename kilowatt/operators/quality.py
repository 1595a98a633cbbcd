"""Completeness and data-quality counts for the telemetry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kilowatt.operators.panel import cell_presence
from kilowatt.functions.exprs import nan_to_null
from kilowatt.sources.schemas import METRICS


def gap_report(metrics: dict[str, DataFrame], calendar: DataFrame, grids: DataFrame) -> DataFrame:
    """Per district seen in any metric table: cells per metric, missing and empty ticks, and
    whether the district is known. Built on the same (tick, grid) aggregate as the panel."""
    cells = cell_presence(metrics)
    n_ticks = calendar.agg(F.count(F.lit(1)).cast("long").alias("n")).select("n").scalar()
    per_grid = cells.groupBy("grid").agg(
        *[F.count_if(F.col(f"has_{m}")).alias(f"{m}_cells") for m in METRICS],
        F.count_if(F.col("has_occupancy") & F.col("occupancy").isNull()).alias("empty_occupancy"),
    )
    known = grids.select("grid", F.lit(1).alias("_known")).dropDuplicates(["grid"])
    out = per_grid.join(known, "grid", "left")
    return out.select(
        F.col("grid").alias("gridID"),
        *[F.col(f"{m}_cells").cast("long") for m in METRICS],
        (n_ticks - F.col("occupancy_cells")).cast("long").alias("missing_occupancy_ticks"),
        F.col("empty_occupancy").cast("long"),
        F.coalesce("_known", F.lit(0)).cast("int").alias("in_grid_info"),
    )


def metric_quality(metrics: dict[str, DataFrame], calendar: DataFrame, grids: DataFrame) -> DataFrame:
    """Per metric: rows, distinct cells, repeats, NULL and NaN cells, unknown districts,
    and distinct ticks outside the calendar."""
    n_ticks = calendar.agg(F.count(F.lit(1)).cast("long").alias("n")).select("n").scalar()
    tagged = None
    for m in METRICS:
        part = metrics[m].select(F.lit(m).alias("metric"), "tick", "grid", "value")
        tagged = part if tagged is None else tagged.unionByName(part)
    cells = tagged.groupBy("metric", "tick", "grid").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(nan_to_null("value").isNull() & ~F.coalesce(F.isnan("value"), F.lit(False))).alias("is_null"),
        F.max(F.coalesce(F.isnan("value"), F.lit(False))).alias("is_nan"),
    )
    per_metric = cells.groupBy("metric").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_cells"),
        F.count_if("is_null").cast("long").alias("null_values"),
        F.count_if("is_nan").cast("long").alias("nan_values"),
    )
    metric_grids = cells.select("metric", "grid").distinct()
    unknown = (
        metric_grids.join(grids.select("grid"), "grid", "left_anti")
        .groupBy("metric").agg(F.count(F.lit(1)).cast("long").alias("unknown_grids"))
    )
    outside = (
        cells.select("metric", "tick").distinct()
        .where((F.col("tick") < 1) | (F.col("tick") > n_ticks))
        .groupBy("metric").agg(F.count(F.lit(1)).cast("long").alias("ticks_outside_calendar"))
    )
    names = tagged.sparkSession.createDataFrame([(m,) for m in METRICS], "metric string")
    out = names.join(per_metric, "metric", "left").join(unknown, "metric", "left").join(outside, "metric", "left")
    return out.select(
        "metric",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("distinct_cells", F.lit(0)).cast("long").alias("distinct_cells"),
        (F.coalesce("rows", F.lit(0)) - F.coalesce("distinct_cells", F.lit(0))).cast("long").alias("repeated_rows"),
        F.coalesce("null_values", F.lit(0)).cast("long").alias("null_values"),
        F.coalesce("nan_values", F.lit(0)).cast("long").alias("nan_values"),
        F.coalesce("unknown_grids", F.lit(0)).cast("long").alias("unknown_grids"),
        F.coalesce("ticks_outside_calendar", F.lit(0)).cast("long").alias("ticks_outside_calendar"),
    )
