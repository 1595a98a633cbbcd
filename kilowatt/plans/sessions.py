"""Session jobs over the raw export ``charge_sessions``."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS, Settings
from kilowatt.operators import sessions as ops
from kilowatt.operators import stations, versions
from kilowatt.sources.checks import REQUIRED_SESSION_COLUMNS, warn_absent, warn_missing
from kilowatt.sources.sinks import dated_layout, work_path, write_table
from kilowatt.sources.tables import absent_columns, read_charge_sessions, read_session_deliveries


def session_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valid session per sessionID with parsed GMT times and durations."""
    return ops.clean_sessions(read_charge_sessions(spark, base_dir))


def session_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned session: utilisation, revenue, idle cost, calendar parts and flags."""
    feats = ops.session_features(ops.clean_sessions(read_charge_sessions(spark, base_dir)))
    return feats.select(
        "sessionID", "charger_util_rate", "revenue_per_session", "energy_cost_per_kWh",
        "revenue_per_kWh", "idle_opportunity_cost", "date", "hour", "day_of_week", "month",
        "is_weekend", "is_peak_hour", "time_of_day", "user_info_available",
        "user_inputs_available", "price_sensitivity",
    )


def station_hour_queue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions starting at the same station in the same clock hour, per session."""
    counted = ops.station_counts(ops.clean_sessions(read_charge_sessions(spark, base_dir)))
    return counted.select("sessionID", "stationID", "hour_slot", "queue_length_proxy", "isCongested")


def station_daily_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of the same station on the same connect date, per session."""
    counted = ops.station_counts(ops.clean_sessions(read_charge_sessions(spark, base_dir)))
    return counted.select("sessionID", "stationID", "date", "daily_sessions", "occupancy_density")


def station_load_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected and charging time, energy and the most cars at once, per station and clock hour."""
    return stations.load_curve(ops.clean_sessions(read_charge_sessions(spark, base_dir)))


def session_version_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery of records: repeats, superseded versions and corrections that changed a cleaning verdict."""
    return versions.delivery_report(read_session_deliveries(spark, base_dir), read_charge_sessions(spark, base_dir))


def revenue_restatements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivery and month: how late and corrected records changed revenue that was already reported."""
    return versions.revenue_restatements(read_session_deliveries(spark, base_dir), read_charge_sessions(spark, base_dir))


def off_peak_charging_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly load of every station, in fact and with charging moved outside the peak hours.

    The planned periods of every session are written to a fresh folder under the shared folder.
    """
    clean = ops.clean_sessions(read_charge_sessions(spark, base_dir))
    path = work_path(spark, "charging_periods", fresh=True)
    write_table(stations.off_peak_periods(clean), path)
    return stations.planned_load(clean, spark.read.parquet(path))


def session_cleaning_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows left after each cleaning rule, in order."""
    return ops.cleaning_funnel(read_charge_sessions(spark, base_dir))


def session_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that cleaning rejects, each with the first rule it failed; written to a fresh folder under the shared folder."""
    path = work_path(spark, "session_quarantine", fresh=True)
    write_table(ops.quarantined_sessions(read_charge_sessions(spark, base_dir)), path)
    return spark.read.parquet(path)


def load_processed_sessions(spark: SparkSession, base_dir: str, s: Settings = DEFAULTS) -> DataFrame:
    """The processed sessions, derived from the raw export."""
    return ops.processed_sessions(read_charge_sessions(spark, base_dir), s)


def run_session_preprocessing(
    spark: SparkSession, raw: DataFrame, out_dir: str, s: Settings = DEFAULTS
) -> DataFrame:
    """Clean, derive, and write processed sessions and the quarantine table.

    Writes ``<out_dir>/processed_sessions`` partitioned by date, ordered by
    connect time within each partition, and ``<out_dir>/session_quarantine``
    beside it. Both replace earlier output. Returns the written table read back.
    """
    warn_missing(raw, ops.VERSION_INPUT, "raw sessions")
    # Both outputs start from the measured latest versions: collapse versions once.
    measured = ops.measured_versions(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        processed = ops.processed_from_clean(ops.kept_sessions(measured, s), s)
        warn_missing(processed, REQUIRED_SESSION_COLUMNS, "processed sessions")
        target = os.path.join(out_dir, "processed_sessions")
        write_table(processed, target, partition_by=["date"], sort_within=["connectionTime", "sessionID"])
        write_table(ops.rejected_sessions(measured, s), os.path.join(out_dir, "session_quarantine"))
    finally:
        measured.unpersist()
    return spark.read.parquet(target).select(*ops.PROCESSED_COLUMNS)


def session_preprocessing(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole session job; output goes to a fresh folder under the shared folder."""
    warn_absent(absent_columns(spark, base_dir, "charge_sessions"), "raw sessions")
    out_dir = work_path(spark, "session_preprocessing", fresh=True)
    return run_session_preprocessing(spark, read_charge_sessions(spark, base_dir), out_dir)


def _dynamic_overwrite(df: DataFrame, path: str, partition_by: list[str], sort_within: list[str] | None = None) -> None:
    """Replace only the partitions present in ``df``, laid out as in write_table."""
    dated_layout(df, partition_by, sort_within).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


VERSION_BUCKETS = 64


def merge_session_delivery(
    spark: SparkSession, store_dir: str, delivery: DataFrame, s: Settings = DEFAULTS
) -> DataFrame:
    """Merge a delivery of raw records into the processed sessions under ``store_dir``.

    ``store_dir`` holds ``versions`` (the latest raw record per sessionID, kept
    or not, with the columns cleaning reads, bucketed by a hash of sessionID) and ``processed_sessions``
    (partitioned by date). Only touched version buckets and touched dates are
    rewritten. Per sessionID the latest modifiedAt wins across all deliveries;
    station-hour and station-day counts are recounted over every touched date.
    Merging the same delivery again changes nothing. Returns the processed table.
    """
    versions_path = os.path.join(store_dir, "versions")
    processed_path = os.path.join(store_dir, "processed_sessions")
    bucket = F.pmod(F.xxhash64("sessionID"), F.lit(VERSION_BUCKETS)).cast("int")
    raw_cols = list(ops.VERSION_INPUT)
    has_store = _exists(spark, versions_path)

    delivery = delivery.select(*raw_cols)
    incoming = delivery.withColumn("_bucket", bucket)
    if has_store:
        old_versions = spark.read.parquet(versions_path)
        touched_buckets = incoming.select("_bucket").distinct()
        pool = old_versions.join(touched_buckets, "_bucket", "left_semi").select(*raw_cols).unionByName(delivery.select(*raw_cols))
    else:
        pool = delivery.select(*raw_cols)
    merged = ops.latest_versions(pool).select(*raw_cols).withColumn("_bucket", bucket).persist()
    touched_ids = incoming.select("sessionID").distinct()
    changed = merged.join(touched_ids, "sessionID", "left_semi")

    staged = os.path.join(store_dir, "_staged")
    # Several steps read the delivered sessions: clean them once.
    write_table(ops.session_features(ops.clean_sessions(changed.drop("_bucket"), s), s), os.path.join(staged, "changed"))
    new_rows = spark.read.parquet(os.path.join(staged, "changed"))
    count_cols = ("hour_slot", "queue_length_proxy", "isCongested", "daily_sessions", "occupancy_density")
    base_cols = [c for c in ops.PROCESSED_COLUMNS if c not in count_cols]
    if has_store and _exists(spark, processed_path):
        processed = spark.read.parquet(processed_path)
        old_dates = processed.join(touched_ids, "sessionID", "left_semi").select("date")
        dates = old_dates.unionByName(new_rows.select("date")).distinct()
        touched_dates = dates
        kept = processed.join(dates, "date", "left_semi").join(touched_ids, "sessionID", "left_anti").select(*base_cols)
        rows = kept.unionByName(new_rows.select(*base_cols))
    else:
        touched_dates = None
        rows = new_rows.select(*base_cols)
    recounted = ops.station_counts(rows.drop("date")).select(*ops.PROCESSED_COLUMNS)
    # Stage both results too: the stored tables they replace are read above.
    write_table(recounted, os.path.join(staged, "processed"))
    write_table(merged, os.path.join(staged, "versions"))
    merged.unpersist()
    current = spark.read.parquet(os.path.join(staged, "processed"))
    # Dates whose last session was dropped or moved get no new rows, so their old ones are replaced by an empty file.
    emptied = [] if touched_dates is None else touched_dates.join(current.select("date"), "date", "left_anti").collect()
    _dynamic_overwrite(spark.read.parquet(os.path.join(staged, "versions")), versions_path, ["_bucket"])
    _dynamic_overwrite(current, processed_path, ["date"], ["connectionTime", "sessionID"])
    for row in emptied:
        current.drop("date").limit(0).write.mode("overwrite").parquet(os.path.join(processed_path, f"date={row.date}"))
    return spark.read.parquet(processed_path).select(*ops.PROCESSED_COLUMNS)


def _exists(spark: SparkSession, path: str) -> bool:
    from kilowatt.sources.storage import path_exists

    return path_exists(spark, os.path.join(path, "_SUCCESS")) or path_exists(spark, path)
