"""Pricing episodes and the stand-in demand signal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS, Settings
from kilowatt.operators.panel import district_order
from kilowatt.operators.ranking import with_ranges


def with_episodes(panel: DataFrame, episodes: int = DEFAULTS.episodes) -> DataFrame:
    """Add ``episode``: rows in (timestamp, gridID) order cut into ``episodes`` equal batches.

    Rows without a timestamp come last. With N rows and size = floor(N / episodes), row r gets ceil(r / size); rows
    past episodes x size get NULL.

    Rows are counted per tick (a small aggregate), which tells in which ticks
    an episode starts: ``episodes`` + 1 at most. Only their rows are ranked, by
    ranges of districts. That gives the first row of every episode, and each
    panel row takes its episode by comparison with these, without a shuffle.
    """
    ts, place = "timestamp", ["timestamp", "gridID", "timestamp_idx"]
    position_key = F.struct(F.col(ts).isNull().alias("undated"), *place)
    counts = panel.groupBy(ts).agg(F.count(F.lit(1)).alias("_n"))
    # One row per tick: the running offsets are taken over the tick counts.
    before = Window.orderBy(F.col(ts).asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ticks = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    size = F.floor(counts.agg(F.sum("_n").alias("n")).select("n").scalar() / F.lit(episodes))

    def starts(position):
        """Episodes that start at or before a position; the rows left over count as one more."""
        return F.when(size > 0, F.least(F.ceil(position / size), F.lit(episodes + 1))).otherwise(0)

    starting = ticks.where(starts(F.col("_offset") + F.col("_n")) > starts(F.col("_offset"))).select(F.col(ts).alias("_tick"), "_offset")
    rows = with_ranges(panel.select(*place).join(F.broadcast(starting), F.col(ts).eqNullSafe(F.col("_tick"))), "gridID", "_range")
    earlier = Window.partitionBy("_tick").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("_tick", "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col("_tick").alias("_of_tick"), F.col("_range").alias("_of_range"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_earlier")
    )
    within = Window.partitionBy("_tick", "_range").orderBy("gridID", "timestamp_idx")
    position = F.col("_offset") + F.col("_earlier") + F.col("_rank")
    first_rows = (
        rows.withColumn("_rank", F.row_number().over(within))
        .join(F.broadcast(ranges), F.col("_tick").eqNullSafe(F.col("_of_tick")) & (F.col("_range") == F.col("_of_range")))
        .where(starts(position) > starts(position - 1))
        .agg(F.collect_list(position_key).alias("rows"))
        .select("rows")
        .scalar()
    )
    episode = F.size(F.filter("_first_rows", lambda first: first <= position_key))
    return (
        panel.withColumn("_first_rows", first_rows)
        .withColumn("episode", F.when(episode.between(1, episodes), episode))
        .drop("_first_rows")
    )


def standin_predictions(panel: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """A simple demand predictor: the trailing 12-row (one hour) mean utilisation per district.

    Adds predicted_util and the model-style flags to every panel row; rows
    with an incomplete feature set are kept so they still count in windows.
    """
    frame = district_order().rowsBetween(-(s.standin_rows - 1), 0)
    pred = F.avg("charger_util_rate").over(frame)
    out = panel.withColumn("predicted_util", pred)
    return out.withColumns(
        {
            "congestion_prob": F.when(F.col("predicted_util") > s.surge_threshold, 1.0).otherwise(0.0),
            "discount_prob": F.when(F.col("predicted_util") < s.discount_threshold, 1.0).otherwise(0.0),
        }
    )


def complete_features(df: DataFrame) -> DataFrame:
    """Rows where the demand features the stand-in stands for are all present."""
    return df.where(
        F.col("CBD").isNotNull() & F.col("dynamic_pricing").isNotNull() & F.col("count").isNotNull()
        & F.col("fast_count").isNotNull() & F.col("rolling_3h_volume").isNotNull()
    )


def demand_signal(scored: DataFrame, s: Settings = DEFAULTS, *also: Column) -> DataFrame:
    """Per (episode, gridID, hour): prediction summary, flags, volume, district facts, zone.

    ``scored`` holds panel rows with episode, predicted_util, congestion_prob
    and discount_prob; rows without an episode or prediction are left out.
    ``also`` are further aggregates of these rows.
    """
    rows = scored.where(F.col("episode").isNotNull() & F.col("predicted_util").isNotNull())
    sig = rows.groupBy("episode", "gridID", "hour").agg(
        F.avg("predicted_util").alias("mean_predicted_util"),
        F.max("predicted_util").alias("max_predicted_util"),
        F.avg("congestion_prob").alias("congestion_prob"),
        F.avg("discount_prob").alias("discount_prob"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total_volume"),
        # District constants: max stands in for "first" and is order-free.
        F.max("CBD").alias("is_CBD"),
        F.max("dynamic_pricing").alias("has_dynamic_pricing"),
        F.max("count").alias("total_chargers"),
        *also,
    )
    rec = (
        F.when(F.col("discount_prob") > 0.6, "discount")
        .when(F.col("congestion_prob") > 0.3, "surge")
        .otherwise("standard")
    )
    return sig.withColumn("pricing_recommendation", rec)


def zone_recommendation_counts(signal: DataFrame) -> DataFrame:
    """Per episode: district-hours recommended for each zone, and the mean prediction."""
    rec = F.col("pricing_recommendation")
    return signal.groupBy("episode").agg(
        F.count(F.lit(1)).alias("district_hours"),
        F.count_if(rec == "surge").alias("surge_count"),
        F.count_if(rec == "discount").alias("discount_count"),
        F.count_if(rec == "standard").alias("standard_count"),
        F.avg("mean_predicted_util").alias("mean_predicted_util"),
    )


def episode_queues(panel_with_episodes: DataFrame) -> DataFrame:
    """Mean panel queue proxy per episode, the 'before' queue of the wait KPI."""
    return (
        panel_with_episodes.where(F.col("episode").isNotNull())
        .groupBy("episode").agg(F.avg("queue_length_proxy").alias("queue_before_raw"))
    )
