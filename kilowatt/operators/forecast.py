"""Day-ahead forecasts of district utilisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.functions.exprs import clip, safe_div

#: Weight of the usual level in a forecast while no earlier day tells a better one.
FIRST_WEIGHT = 0.5


def hourly_levels(panel: DataFrame) -> DataFrame:
    """Mean utilisation of known districts per date, district and hour."""
    rows = panel.where(F.col("timestamp").isNotNull() & F.col("count").isNotNull())
    return rows.groupBy("date", "gridID", "hour", "is_weekend").agg(F.avg("charger_util_rate").alias("actual_util"))


def _earlier_means(levels: DataFrame, *keys: str) -> DataFrame:
    """(date, keys, usual): the mean level over earlier dates, from one row for each date and key."""
    daily = levels.groupBy("date", *keys).agg(F.sum("actual_util").alias("total"), F.count("*").alias("n"))
    before = Window.partitionBy(*keys).orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return daily.select("date", *keys, safe_div(F.sum("total").over(before), F.sum("n").over(before)).alias("usual"))


def day_ahead_forecasts(levels: DataFrame) -> DataFrame:
    """Add ``forecast_util``, made for each row from the dates before its own.

    A forecast lies between yesterday's level and the usual one: the mean over
    earlier working days or earlier weekends, at the same district and hour. The
    weight between the two is the one that would have left the least squared error
    over all earlier dates. Where a district and hour have no such past, the mean of
    all their earlier days stands in, then the district's, the hour's over all
    districts and that of all districts.
    """
    place = Window.partitionBy("gridID", "hour")
    alike = Window.partitionBy("gridID", "hour", "is_weekend").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    in_order = place.orderBy("date")
    yesterday = F.when(F.lag("date").over(in_order) == F.date_sub("date", 1), F.lag("actual_util").over(in_order))
    known = levels.withColumns(
        {
            "yesterday": yesterday,
            "usual": F.coalesce(F.avg("actual_util").over(alike), F.avg("actual_util").over(in_order.rowsBetween(Window.unboundedPreceding, -1))),
        }
    )
    # These three tables have a row for each date and district, hour, or nothing else.
    for keys in (("gridID",), ("hour",), ()):
        wider = _earlier_means(levels, *keys).withColumnRenamed("usual", "wider")
        known = known.join(wider, ["date", *keys], "left").withColumn("usual", F.coalesce("usual", "wider")).drop("wider")
    step, miss = F.col("usual") - F.col("yesterday"), F.col("actual_util") - F.col("yesterday")
    by_date = known.groupBy("date").agg(F.sum(step * miss).alias("shared"), F.sum(step * step).alias("squared"))
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    weight = F.coalesce(clip(safe_div(F.sum("shared").over(before), F.sum("squared").over(before)), 0.0, 1.0), F.lit(FIRST_WEIGHT))
    weighted = known.join(by_date.select("date", weight.alias("weight")), "date")
    forecast = F.coalesce(F.col("yesterday") + F.col("weight") * step, F.col("usual"), F.col("yesterday"))
    return weighted.withColumn("forecast_util", clip(forecast, 0.0, 1.0)).select(*levels.columns, "forecast_util")


def last_dates(levels: DataFrame, share: float = 0.2) -> DataFrame:
    """Rows of the last ``share`` of the dates, rounded up, without the first date."""
    dates = levels.select("date").distinct()
    # One row for each date.
    ranked = dates.select("date", F.row_number().over(Window.orderBy(F.col("date").desc())).alias("place"), F.count("*").over(Window.partitionBy()).alias("all"))
    planned = ranked.where((F.col("place") <= F.ceil(F.col("all") * share)) & (F.col("place") < F.col("all"))).select("date")
    return levels.join(planned, "date", "left_semi")
