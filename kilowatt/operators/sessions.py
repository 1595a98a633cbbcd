"""Charging-session cleaning and per-session features.

The raw export repeats records (same record_id) and re-delivers corrected
versions of a session (new record_id, later modifiedAt). Cleaning keeps the
latest version per sessionID, parses the GMT time text, derives durations in
hours and drops sessions that break the validity rules. Features are then
plain projections, plus two per-station counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatt.config import DEFAULTS, Settings
from kilowatt.functions.exprs import clip, epoch_micros, flag, gmt_timestamp, safe_div, time_of_day

# Raw columns carried into the cleaned sessions, in output order.
KEPT_RAW = (
    "sessionID", "stationID", "siteID", "spaceID", "connectionTime", "disconnectTime",
    "doneChargingTime", "kWhDelivered", "userID", "WhPerMile", "kWhRequested",
    "milesRequested", "minutesAvailable", "requestedDeparture",
)
# Raw columns cleaning reads: the kept ones plus the version keys. Selecting
# them before the version aggregate lets the scan skip the long JSON and
# export-noise fields.
VERSION_INPUT = KEPT_RAW + ("record_id", "modifiedAt")
DURATIONS = ("session_duration_hr", "charging_duration_hr", "idle_time_hr")
CLEAN_COLUMNS = KEPT_RAW + DURATIONS

# Cleaning rules in the order they are applied, as (name, condition). A NULL
# condition fails the rule.
def _rules(s: Settings):
    return (
        ("required_present", F.col("raw_connect").isNotNull() & F.col("raw_disconnect").isNotNull() & F.col("kWhDelivered").isNotNull()),
        ("times_parsed", F.col("connectionTime").isNotNull() & F.col("disconnectTime").isNotNull()),
        ("idle_nonnegative", F.col("idle_time_hr") >= 0),
        ("charging_nonnegative", F.col("charging_duration_hr") >= 0),
        ("session_positive", F.col("session_duration_hr") > 0),
        ("session_max_24h", F.col("session_duration_hr") <= s.max_session_hours),
        ("kwh_max_100", F.col("kWhDelivered") <= s.max_kwh),
    )


# Names of the cleaning rules, in the order they are applied.
RULE_NAMES = (
    "required_present", "times_parsed", "idle_nonnegative", "charging_nonnegative",
    "session_positive", "session_max_24h", "kwh_max_100",
)


def _latest(records: DataFrame, columns) -> DataFrame:
    """``columns`` of one record per sessionID: the version with the latest modifiedAt.

    Repeated records collapse for free. Unparsable modifiedAt counts as earliest;
    ties go to the greatest record_id. A grouped maximum aggregates partially on
    the map side, so even a record copied a billion times never lands whole in
    one task.
    """
    values = [c for c in columns if c not in ("sessionID", "record_id")]
    version = F.struct(gmt_timestamp("modifiedAt").alias("_modified"), "record_id", *values)
    picked = records.groupBy("sessionID").agg(F.max(version).alias("v"))
    return picked.select(*["sessionID" if c == "sessionID" else F.col("v").getField(c).alias(c) for c in columns])


def latest_versions(raw: DataFrame) -> DataFrame:
    """The latest version of each session, as exported, with the columns cleaning reads."""
    return _latest(raw, VERSION_INPUT)


def measured_versions(raw: DataFrame) -> DataFrame:
    """The latest version of each session, parsed and measured.

    Records are measured before versions are compared: later filters and formulas
    then read finished values. Over the time text, Spark would repeat the parsing
    in each of them.
    """
    measured = parse_and_measure(raw.select(*VERSION_INPUT))
    return _latest(measured, [c for c in measured.columns if c != "modifiedAt"])


def _hours_between(start: Column, end: Column) -> Column:
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / F.lit(3600.0 * 1e6)


def parse_and_measure(versions: DataFrame) -> DataFrame:
    """Parse the three times and derive durations in hours; keeps the raw connect text."""
    df = versions.select(
        *[c for c in versions.columns if c not in ("connectionTime", "disconnectTime", "doneChargingTime")],
        F.col("connectionTime").alias("raw_connect"),
        F.col("disconnectTime").alias("raw_disconnect"),
        gmt_timestamp("connectionTime").alias("connectionTime"),
        gmt_timestamp("disconnectTime").alias("disconnectTime"),
        gmt_timestamp("doneChargingTime").alias("doneChargingTime"),
    )
    session = _hours_between(F.col("connectionTime"), F.col("disconnectTime"))
    charging = _hours_between(F.col("connectionTime"), F.col("doneChargingTime"))
    return df.withColumns(
        {
            "session_duration_hr": session,
            "charging_duration_hr": charging,
            "idle_time_hr": session - charging,
        }
    )


def first_failed_rule(s: Settings = DEFAULTS) -> Column:
    """Name of the first cleaning rule a measured record fails; NULL when it passes."""
    expr = None
    for name, cond in _rules(s):
        failed = ~F.coalesce(cond, F.lit(False))
        expr = F.when(failed, F.lit(name)) if expr is None else expr.when(failed, F.lit(name))
    return expr


def clean_sessions(raw: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Raw records to one valid session per sessionID (17 columns)."""
    return kept_sessions(measured_versions(raw), s)


def kept_sessions(measured: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Measured latest versions that pass every cleaning rule (17 columns)."""
    keep = None
    for _, cond in _rules(s):
        keep = cond if keep is None else keep & cond
    return measured.where(keep).select(*CLEAN_COLUMNS)


def quarantined_sessions(raw: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Latest versions that cleaning rejects, with the first rule each failed."""
    return rejected_sessions(measured_versions(raw), s)


def rejected_sessions(measured: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Measured latest versions that fail a rule, with the first rule failed."""
    return (
        measured.select("sessionID", "record_id", first_failed_rule(s).alias("reason"), F.col("raw_connect").alias("raw_connectionTime"))
        .where(F.col("reason").isNotNull())
    )


def cleaning_funnel(raw: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Rows left after each rule, applied cumulatively; one scan of the versions."""
    measured = measured_versions(raw)
    aggs = [F.count(F.lit(1)).alias("s1")]
    cum = None
    for i, (_, cond) in enumerate(_rules(s), start=2):
        cum = F.coalesce(cond, F.lit(False)) if cum is None else cum & F.coalesce(cond, F.lit(False))
        aggs.append(F.count_if(cum).alias(f"s{i}"))
    counts = measured.agg(*aggs)
    raw_rows = raw.agg(F.count(F.lit(1)).alias("n")).select("n").scalar()
    names = ("raw", "deduplicated") + RULE_NAMES
    stack_args = ", ".join(f"{i}, '{name}', s{i}" for i, name in enumerate(names))
    return counts.withColumn("s0", raw_rows).selectExpr(
        f"stack({len(names)}, {stack_args}) as (step, rule, rows_left)"
    ).select(F.col("step").cast("int"), "rule", F.col("rows_left").cast("long"))


def session_features(clean: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Per-session utilisation, flat-tariff revenue, idle cost, calendar and flags."""
    connect = F.col("connectionTime")
    revenue = F.col("kWhDelivered") * F.lit(s.base_tariff)
    hour = F.hour(connect)
    dow = F.weekday(connect)
    return clean.withColumns(
        {
            "charger_util_rate": safe_div("charging_duration_hr", "session_duration_hr"),
            "revenue_per_session": revenue,
            "energy_cost_per_kWh": F.lit(s.base_tariff),
            "revenue_per_kWh": safe_div(revenue, "kWhDelivered"),
            "idle_opportunity_cost": F.col("idle_time_hr") * F.lit(s.idle_kwh / s.idle_hours) * F.lit(s.base_tariff),
            "date": F.to_date(connect),
            "hour": hour,
            "day_of_week": dow,
            "month": F.month(connect),
            "is_weekend": flag(dow >= 5),
            "is_peak_hour": flag(hour.isin(*s.session_peak_hours)),
            "time_of_day": time_of_day(hour),
            "user_info_available": flag(F.col("userID").isNotNull()),
            "user_inputs_available": flag(F.col("kWhRequested").isNotNull()),
            "price_sensitivity": F.coalesce(clip(safe_div(F.lit(1.0), "session_duration_hr"), 0.0, s.max_sensitivity), F.lit(0.0)),
        }
    )


def hour_slot(ts: Column) -> Column:
    """A zone-less timestamp cut down to the whole hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def station_counts(clean: DataFrame) -> DataFrame:
    """Attach station-hour and station-day session counts to each session.

    Counts are grouped aggregates (map-side combined) joined back on the
    station key; a NULL station never joins, so it gets NULL counts. A hot
    station splits across tasks through adaptive skew-join handling, and small
    count tables become broadcast joins at run time.
    """
    df = clean.withColumns({"hour_slot": hour_slot(F.col("connectionTime")), "date": F.to_date("connectionTime")})
    base = df.where(F.col("stationID").isNotNull())
    per_hour = base.groupBy("stationID", "hour_slot").agg(F.count(F.lit(1)).alias("queue_length_proxy"))
    per_day = base.groupBy("stationID", "date").agg(F.count(F.lit(1)).alias("daily_sessions"))
    out = df.join(per_hour, ["stationID", "hour_slot"], "left").join(per_day, ["stationID", "date"], "left")
    return out.withColumns(
        {
            "isCongested": flag(F.col("queue_length_proxy") > 1),
            "occupancy_density": F.col("daily_sessions") / F.lit(24.0),
        }
    )


# The processed-sessions table, in column order.
PROCESSED_COLUMNS = (
    "sessionID", "stationID", "siteID", "spaceID", "connectionTime", "disconnectTime",
    "doneChargingTime", "kWhDelivered", "revenue_per_kWh", "session_duration_hr",
    "charging_duration_hr", "idle_time_hr", "charger_util_rate", "revenue_per_session",
    "energy_cost_per_kWh", "hour_slot", "queue_length_proxy", "isCongested", "daily_sessions",
    "occupancy_density", "idle_opportunity_cost", "date", "hour", "day_of_week", "month",
    "is_weekend", "is_peak_hour", "time_of_day", "user_info_available", "userID",
    "user_inputs_available", "WhPerMile", "kWhRequested", "milesRequested", "minutesAvailable",
    "requestedDeparture", "price_sensitivity",
)


def processed_sessions(raw: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """The whole session chain: clean, derive features, count per station (37 columns)."""
    return processed_from_clean(clean_sessions(raw, s), s)


def processed_from_clean(clean: DataFrame, s: Settings = DEFAULTS) -> DataFrame:
    """Features and per-station counts of cleaned sessions (37 columns)."""
    feats = session_features(clean, s).drop("date")
    return station_counts(feats).select(*PROCESSED_COLUMNS)
