"""District telemetry panel: tick index, metric alignment and per-cell features.

The four metric tables (occupancy, price, duration, volume) arrive as long
cells (tick, grid, value) with repeats, NaNs and missing cells. They are
aligned with ONE shuffle: the tables are unioned with a metric tag and grouped
by (tick, grid), which also collapses repeats map-side. Occupancy decides
which cells exist. Timestamps and district attributes come from two small
dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS, Settings
from kilowatt.functions.exprs import clip, nan_to_null, safe_div, time_of_day
from kilowatt.operators.ranking import global_row_number
from kilowatt.sources.schemas import METRICS

GRID_ATTRIBUTES = ("count", "fast_count", "slow_count", "area", "lon", "la", "CBD", "dynamic_pricing")

CELL_COLUMNS = (
    "timestamp_idx", "timestamp", "gridID", "occupancy", "price", "duration", "volume",
) + GRID_ATTRIBUTES

FEATURE_COLUMNS = (
    "hour", "minute", "day_of_week", "day_of_month", "month", "date", "is_weekend",
    "time_of_day", "is_peak_hr", "charger_util_rate", "est_kwh_per_session", "actual_price",
    "revenue_per_session", "energy_cost_per_kWh", "demand_supply_ratio", "queue_length_proxy",
    "occupancy_density", "is_congested", "is_underutilized", "pricing_zone",
    "actual_total_revenue", "baseline_total_revenue", "actual_vs_baseline",
)

PANEL_COLUMNS = CELL_COLUMNS + FEATURE_COLUMNS[:20] + ("rolling_3h_volume",) + FEATURE_COLUMNS[20:]


def tick_index(calendar: DataFrame) -> DataFrame:
    """timestamp_idx = 1-based rank of each calendar row by its timestamp."""
    ts = F.try_make_timestamp_ntz(
        years=F.col("year"), months=F.col("month"), days=F.col("day"),
        hours=F.col("hour"), mins=F.col("minute"), secs=F.col("second"),
    )
    stamped = calendar.select(ts.alias("timestamp"), F.to_date(ts).alias("_day"))
    ranked = global_row_number(stamped, "_day", [F.col("timestamp")], "timestamp_idx")
    return ranked.select(F.col("timestamp_idx").cast("int"), "timestamp")


def cell_presence(metrics: dict[str, DataFrame]) -> DataFrame:
    """Per distinct (tick, grid): which metrics have a cell, each metric's value,
    and whether its raw value was NaN. Repeated rows count once."""
    parts = [
        metrics[m].select(
            "tick", "grid", F.lit(m).alias("metric"), nan_to_null("value").alias("value"),
            F.isnan("value").alias("nan"),
        )
        for m in METRICS
    ]
    tagged = parts[0]
    for p in parts[1:]:
        tagged = tagged.unionByName(p)
    aggs = []
    for m in METRICS:
        is_m = F.col("metric") == m
        aggs += [
            F.max(F.when(is_m, F.col("value"))).alias(m),
            F.max(is_m).alias(f"has_{m}"),
            F.max(is_m & F.coalesce(F.col("nan"), F.lit(False))).alias(f"nan_{m}"),
        ]
    return tagged.groupBy("tick", "grid").agg(*aggs)


def align_cells(metrics: dict[str, DataFrame], ticks: DataFrame, grids: DataFrame) -> DataFrame:
    """One row per distinct occupancy cell with the four metrics, timestamp and district attributes."""
    cells = cell_presence(metrics).where(F.col("has_occupancy"))
    dims = grids.select(F.col("grid"), *GRID_ATTRIBUTES)
    out = (
        cells.join(ticks, cells["tick"] == ticks["timestamp_idx"], "left")
        .drop("timestamp_idx")
        .join(dims, "grid", "left")
    )
    return out.select(
        F.col("tick").alias("timestamp_idx"), "timestamp", F.col("grid").alias("gridID"),
        *METRICS, *GRID_ATTRIBUTES,
    )


def panel_features(cells: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Calendar parts, utilisation, price, revenue, queue, density and zone per cell."""
    ts = F.col("timestamp")
    hour = F.hour(ts)
    dow = F.weekday(ts)
    util = F.coalesce(clip(safe_div("occupancy", "count"), 0.0, 1.0), F.lit(0.0))
    kwh = F.col("duration") * F.lit(s.charger_kw)
    price = F.col("price") * F.lit(s.base_tariff)
    ratio = F.coalesce(safe_div("volume", "count"), F.lit(0.0))
    out = cells.withColumns(
        {
            "hour": hour,
            "minute": F.minute(ts),
            "day_of_week": dow,
            "day_of_month": F.dayofmonth(ts),
            "month": F.month(ts),
            "date": F.to_date(ts),
            "is_weekend": (dow >= 5).cast("int"),
            "time_of_day": time_of_day(hour),
            "is_peak_hr": hour.isin(*s.panel_peak_hours).cast("int"),
            "charger_util_rate": util,
            "est_kwh_per_session": kwh,
            "actual_price": price,
            "energy_cost_per_kWh": price,
            "demand_supply_ratio": ratio,
        }
    )
    u = F.col("charger_util_rate")
    out = out.withColumns(
        {
            "revenue_per_session": F.col("est_kwh_per_session") * F.col("actual_price"),
            "queue_length_proxy": F.greatest(F.col("demand_supply_ratio") - 1.0, F.lit(0.0)),
            "occupancy_density": F.coalesce(safe_div("occupancy", "area"), F.lit(0.0)),
            "is_congested": (u > s.surge_threshold).cast("int"),
            "is_underutilized": (u < s.discount_threshold).cast("int"),
            "pricing_zone": F.when(u < s.discount_threshold, "discount").when(u > s.surge_threshold, "surge").otherwise("standard"),
        }
    )
    return out.withColumns(
        {
            "actual_total_revenue": F.col("revenue_per_session") * F.col("volume"),
            "baseline_total_revenue": F.col("est_kwh_per_session") * F.lit(s.base_tariff) * F.col("volume"),
        }
    ).withColumn("actual_vs_baseline", F.col("actual_total_revenue") - F.col("baseline_total_revenue"))


def district_order():
    """Per-district time order used by every trailing window of the panel."""
    return Window.partitionBy("gridID").orderBy(F.col("timestamp").asc_nulls_first(), F.col("timestamp_idx"))


def rolling_volume(panel: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """rolling_3h_volume: mean non-NULL volume of the current and up to 35 earlier rows.

    The window is partitioned by district; a district holds at most one row per
    tick, so a partition is bounded by the calendar length, not by data volume.
    """
    frame = district_order().rowsBetween(-(s.rolling_rows - 1), 0)
    return panel.withColumn("rolling_3h_volume", F.avg("volume").over(frame))


def build_panel(metrics: dict[str, DataFrame], calendar: DataFrame, grids: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """The 39-column district-by-tick panel."""
    cells = align_cells(metrics, tick_index(calendar), grids)
    return rolling_volume(panel_features(cells, s), s).select(*PANEL_COLUMNS)


def unpivot_metric(wide: DataFrame, tick_col: str = "tick") -> DataFrame:
    """A wide matrix (a row per tick, a column per district id) to long cells.

    Every (tick, district column) pair is kept, NULL cells included; the
    column name is read as the district id.
    """
    grid_cols = [c for c in wide.columns if c != tick_col]
    long = wide.unpivot([F.col(tick_col)], [F.col(f"`{c}`") for c in grid_cols], "grid", "value")
    return long.select(
        F.col(tick_col).cast("int").alias("tick"), F.col("grid").cast("long").alias("grid"), F.col("value").cast("double")
    )
