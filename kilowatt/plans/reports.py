"""Reporting jobs over processed sessions and the panel."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from kilowatt.operators import profile, reports, stations
from kilowatt.plans.panel import load_panel
from kilowatt.plans.sessions import load_processed_sessions
from kilowatt.sources.checks import missing_column_report
from kilowatt.sources.sinks import work_path, write_table
from kilowatt.sources.tables import absent_columns, read_charge_sessions


def _s(spark, base_dir):
    return load_processed_sessions(spark, base_dir)


def _p(spark, base_dir):
    return load_panel(spark, base_dir)


# Session reports.

def sessions_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per connect hour with the hour's fixed price class."""
    return reports.sessions_by_hour(_s(spark, base_dir))


def sessions_by_weekday(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per weekday, named and classed."""
    return reports.sessions_by_weekday(_s(spark, base_dir))


def energy_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of delivered energy with mean and median."""
    return reports.energy_distribution(_s(spark, base_dir))


def charging_vs_idle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean charging and idle hours per time of day and the idle share."""
    return reports.charging_vs_idle(_s(spark, base_dir))


def idle_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of idle hours with mean and total idle cost."""
    return reports.idle_distribution(_s(spark, base_dir))


def revenue_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of flat-tariff revenue per session with mean and median."""
    return reports.revenue_distribution(_s(spark, base_dir))


def efficiency_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per kWh by connect hour, as a sum and a mean."""
    return reports.efficiency_by_hour(_s(spark, base_dir))


def sensitivity_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of the price-sensitivity score with its mean."""
    return reports.sensitivity_distribution(_s(spark, base_dir))


def sensitivity_by_time_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean price sensitivity per time of day."""
    return reports.sensitivity_by_time_of_day(_s(spark, base_dir))


def station_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-station totals ranked by sessions."""
    return reports.station_summary(_s(spark, base_dir))


def request_fulfilment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and congestion: energy requests met, and departures earlier or later than said."""
    return stations.request_fulfilment(_s(spark, base_dir))


def busiest_stations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 stations with the most cleaned sessions."""
    return reports.busiest_stations(_s(spark, base_dir))


def user_charging_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user charging habits and price sensitivity."""
    return reports.user_charging_profile(_s(spark, base_dir))


def approx_distinct_users_by_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per station."""
    return reports.approx_distinct_users_by_station(_s(spark, base_dir))


def approx_session_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate session-length and energy quantiles per station."""
    return reports.approx_session_quantiles(_s(spark, base_dir))


def station_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station and connect hour: sessions, energy, idle hours and congestion share."""
    return reports.station_hour_profile(_s(spark, base_dir))


def standin_hourly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean actual revenue per session by connect hour."""
    return reports.hourly_mean_revenue(_s(spark, base_dir))


def numeric_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of the main session measures."""
    return profile.numeric_profile(_s(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the raw session records and of the panel."""
    raw = profile.null_profile(read_charge_sessions(spark, base_dir), "raw_sessions")
    return raw.unionByName(profile.null_profile(_p(spark, base_dir), "panel"))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequencies of the raw export's categorical codes."""
    return profile.value_counts(read_charge_sessions(spark, base_dir))


# Panel reports.

def utilization_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean utilisation by hour and weekday."""
    return reports.utilization_heatmap(_p(spark, base_dir))


def zone_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Congested and underutilised shares by hour and weekday."""
    return reports.zone_windows(_p(spark, base_dir))


def utilization_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of utilisation classed by pricing zone."""
    return reports.utilization_distribution(_p(spark, base_dir))


def cbd_vs_suburb(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly utilisation, CBD against the rest."""
    return reports.cbd_vs_suburb(_p(spark, base_dir))


def dynamic_vs_static(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly utilisation and revenue, dynamic against static pricing."""
    return reports.dynamic_vs_static(_p(spark, base_dir))


def revenue_gain_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Telemetry revenue against the flat tariff, per hour and overall."""
    return reports.revenue_gain_by_hour(_p(spark, base_dir))


def utilization_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean utilisation per hour."""
    return reports.utilization_by_hour(_p(spark, base_dir))


def rank_peak_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours ranked by utilisation and labelled peak, shoulder or off-peak."""
    return reports.rank_peak_hours(_p(spark, base_dir))


def period_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box statistics of utilisation per fixed period."""
    return reports.period_volatility(_p(spark, base_dir))


def queue_by_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean queue proxy per hour, flagged above the average hour."""
    return reports.queue_by_hour(_p(spark, base_dir))


def price_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Histogram of the tariff multiplier."""
    return reports.price_distribution(_p(spark, base_dir))


def grid_hour_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per district and hour: utilisation, queue, volume and revenue."""
    return reports.grid_hour_profile(_p(spark, base_dir))


def approx_utilization_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate utilisation quantiles per district."""
    return reports.approx_utilization_quantiles(_p(spark, base_dir))


def zone_and_flag_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Totals of panel zones and flags and of congested sessions."""
    return reports.zone_and_flag_totals(_p(spark, base_dir), _s(spark, base_dir))


def required_column_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Required panel and session columns that are missing (empty when all are present).

    A column that the stored input files lack counts as missing from what is made of them.
    """
    panel = _p(spark, base_dir).drop(*absent_columns(spark, base_dir, "grid_info"))
    sessions = _s(spark, base_dir).drop(*absent_columns(spark, base_dir, "charge_sessions"))
    return missing_column_report(spark, panel, sessions)


SESSION_REPORTS = {
    "sessions_by_hour": reports.sessions_by_hour,
    "sessions_by_weekday": reports.sessions_by_weekday,
    "energy_distribution": reports.energy_distribution,
    "charging_vs_idle": reports.charging_vs_idle,
    "idle_distribution": reports.idle_distribution,
    "revenue_distribution": reports.revenue_distribution,
    "efficiency_by_hour": reports.efficiency_by_hour,
    "sensitivity_distribution": reports.sensitivity_distribution,
    "sensitivity_by_time_of_day": reports.sensitivity_by_time_of_day,
    "station_summary": reports.station_summary,
    "numeric_profile": profile.numeric_profile,
}

PANEL_REPORTS = {
    "utilization_heatmap": reports.utilization_heatmap,
    "zone_windows": reports.zone_windows,
    "utilization_distribution": reports.utilization_distribution,
    "cbd_vs_suburb": reports.cbd_vs_suburb,
    "dynamic_vs_static": reports.dynamic_vs_static,
    "revenue_gain_by_hour": reports.revenue_gain_by_hour,
    "utilization_by_hour": reports.utilization_by_hour,
    "rank_peak_hours": reports.rank_peak_hours,
    "period_volatility": reports.period_volatility,
    "queue_by_hour": reports.queue_by_hour,
    "price_distribution": reports.price_distribution,
    "grid_hour_profile": reports.grid_hour_profile,
}


def run_exploratory_reports(sessions: DataFrame, panel: DataFrame, out_dir: str) -> DataFrame:
    """Write every report table under ``out_dir`` from one read of each input.

    The two inputs are persisted once (memory, spilling to disk) and every
    report aggregates them. Returns one row per report: name, rows, path.
    """
    spark = sessions.sparkSession
    sessions = sessions.persist(StorageLevel.MEMORY_AND_DISK)
    panel = panel.persist(StorageLevel.MEMORY_AND_DISK)
    written = []
    try:
        jobs = [(n, f, sessions) for n, f in SESSION_REPORTS.items()] + [(n, f, panel) for n, f in PANEL_REPORTS.items()]
        jobs.append(("zone_and_flag_totals", lambda p: reports.zone_and_flag_totals(p, sessions), panel))
        for name, fn, src in jobs:
            path = os.path.join(out_dir, name)
            write_table(fn(src), path)
            written.append((name, spark.read.parquet(path).count(), path))
    finally:
        sessions.unpersist()
        panel.unpersist()
    return spark.createDataFrame(written, "report string, rows long, path string")


def exploratory_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole reporting job; tables go to a fresh folder under the shared folder."""
    return run_exploratory_reports(_s(spark, base_dir), _p(spark, base_dir), work_path(spark, "reports", fresh=True))
