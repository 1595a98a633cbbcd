"""Global row numbers without moving all rows into one task.

A plain ``row_number()`` over an unpartitioned window sorts every row in a
single task. Instead rows are counted per coarse key (a small aggregate),
running offsets are taken over those counts, and rows are numbered within
each coarse key. The coarse key must lead the ordering, and each coarse group
must be of bounded size (ticks per day, districts per tick).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(
    df: DataFrame, coarse: str, order: list[Column], name: str = "row_num", descending: bool = False
) -> DataFrame:
    """1-based position of each row in the order (coarse, *order), as a long column.

    ``descending`` orders the coarse key from high to low (NULLs last).
    """
    counts = df.groupBy(coarse).agg(F.count(F.lit(1)).alias("_n"))
    key = F.col(coarse).desc_nulls_last() if descending else F.col(coarse).asc_nulls_first()
    # The running offsets are taken over the per-key counts, one row per coarse key.
    before = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(coarse, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(coarse).orderBy(*order)
    numbered = df.join(offsets, df[coarse].eqNullSafe(offsets[coarse]), "left").drop(offsets[coarse])
    return numbered.withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("long")).drop("_offset")


def with_ranges(df: DataFrame, column: str, name: str, ranges: int = 200) -> DataFrame:
    """Add ``name``: which of about ``ranges`` equally full ranges of ``column`` a row falls in.

    Ranges follow the column's order, NULL first, and rows with equal values
    share one, so that ranks can be taken per range and offset by the ranges
    before it, however many values there are.
    """
    cuts = df.agg(F.percentile_approx(column, [i / ranges for i in range(1, ranges)]).alias("cuts")).select("cuts").scalar()
    found = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut < F.col(column))), F.lit(0))
    return df.withColumn("_cuts", cuts).withColumn(name, found).drop("_cuts")
