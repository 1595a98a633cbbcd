from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kilowatt.operators import sessions as ops
from kilowatt.plans import sessions as jobs
from kilowatt.sources.schemas import CHARGE_SESSIONS
from tests.conftest import assert_frames_match, duckdb_views

SQL = Path(__file__).resolve().parents[1] / "kilowatt" / "plans" / "sql"


def raw_rows(spark, rows):
    """Made-up session records; unspecified fields are NULL."""
    names = CHARGE_SESSIONS.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, CHARGE_SESSIONS)


def rec(sid, rid, connect, disconnect, done, kwh=10.0, station="S1", modified="Mon, 02 Jun 2025 00:00:00 GMT"):
    return {
        "sessionID": sid, "record_id": rid, "clusterID": "01", "siteID": "1", "spaceID": "S1", "timezone": "GMT",
        "stationID": station, "connectionTime": connect, "disconnectTime": disconnect, "doneChargingTime": done,
        "kWhDelivered": kwh, "modifiedAt": modified,
    }


def test_gmt_parse_rules(spark):
    from kilowatt.functions.exprs import gmt_timestamp

    df = spark.createDataFrame(
        [
            ("Wed, 25 Jun 2025 11:08:04 GMT",),
            ("Mon, 25 Jun 2025 11:08:04 GMT",),  # wrong weekday name, valid date
            ("Fri, 31 Feb 2025 11:08:04 GMT",),
            (" Wed, 25 Jun 2025 11:08:04 GMT",),
            ("Wed, 25 Jun 2025 11:08:04 GMT ",),
            ("16/Jan/2025 14:12:56",),
            ("",),
            ("Wed, 25 jun 2025 11:08:04 GMT",),
            (None,),
        ],
        "s string",
    )
    out = [r[0] for r in df.select(gmt_timestamp("s").cast("string")).collect()]
    assert out == ["2025-06-25 11:08:04", "2025-06-25 11:08:04"] + [None] * 7


def test_cleaning_rules_and_versions(spark):
    c = "Mon, 02 Jun 2025 10:00:00 GMT"
    rows = [
        rec("a", "r1", c, "Mon, 02 Jun 2025 12:00:00 GMT", "Mon, 02 Jun 2025 11:00:00 GMT"),
        rec("a", "r1", c, "Mon, 02 Jun 2025 12:00:00 GMT", "Mon, 02 Jun 2025 11:00:00 GMT"),  # exact repeat
        # A later version with a new record id replaces the first.
        rec("b", "r2", c, "Mon, 02 Jun 2025 12:00:00 GMT", None),
        rec("b", "r3", c, "Mon, 02 Jun 2025 12:00:00 GMT", "Mon, 02 Jun 2025 11:30:00 GMT", modified="Tue, 03 Jun 2025 00:00:00 GMT"),
        # Same modifiedAt: the greater record_id wins.
        rec("c", "r4", c, "Mon, 02 Jun 2025 12:00:00 GMT", "Mon, 02 Jun 2025 11:00:00 GMT", kwh=1.0),
        rec("c", "r5", c, "Mon, 02 Jun 2025 12:00:00 GMT", "Mon, 02 Jun 2025 11:00:00 GMT", kwh=2.0),
        rec("d", "r6", c, "Tue, 03 Jun 2025 10:00:00 GMT", c, kwh=100.0),  # exactly 24 h and 100 kWh
        rec("e", "r7", c, c, c),  # zero length
        rec("f", "r8", c, "Mon, 02 Jun 2025 12:00:00 GMT", None),  # no done time
        rec("g", "r9", c, "Mon, 02 Jun 2025 12:00:00 GMT", "Mon, 02 Jun 2025 13:00:00 GMT"),  # done after disconnect
        rec("h", "r10", "bad text", "Mon, 02 Jun 2025 12:00:00 GMT", c),
        rec("i", "r11", c, "Mon, 02 Jun 2025 12:00:00 GMT", c, kwh=100.5),
        rec("j", "r12", c, "Mon, 02 Jun 2025 12:00:00 GMT", c, kwh=None),
    ]
    raw = raw_rows(spark, rows)
    clean = {r["sessionID"]: r for r in ops.clean_sessions(raw).collect()}
    assert sorted(clean) == ["a", "b", "c", "d"]
    assert clean["b"]["charging_duration_hr"] == 1.5
    assert clean["c"]["kWhDelivered"] == 2.0
    assert clean["d"]["session_duration_hr"] == 24.0
    reasons = {r["sessionID"]: r["reason"] for r in ops.quarantined_sessions(raw).collect()}
    assert reasons == {
        "e": "session_positive", "f": "idle_nonnegative", "g": "idle_nonnegative", "h": "times_parsed",
        "i": "kwh_max_100", "j": "required_present",
    }
    funnel = [r["rows_left"] for r in ops.cleaning_funnel(raw).orderBy("step").collect()]
    assert funnel == [13, 10, 9, 8, 6, 6, 5, 5, 4]


def test_filters_read_finished_times(spark):
    c = "Mon, 02 Jun 2025 10:00:00 GMT"
    clean = ops.clean_sessions(raw_rows(spark, [rec("a", "r1", c, "Mon, 02 Jun 2025 12:00:00 GMT", c)]))
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.splitlines() if "Filter" in line]
    assert filters and not any("RLIKE" in line for line in filters)


def test_station_counts_null_station(spark):
    c = "Mon, 02 Jun 2025 10:05:00 GMT"
    rows = [
        rec("a", "r1", c, "Mon, 02 Jun 2025 12:00:00 GMT", c),
        rec("b", "r2", "Mon, 02 Jun 2025 10:55:00 GMT", "Mon, 02 Jun 2025 12:00:00 GMT", "Mon, 02 Jun 2025 11:00:00 GMT"),
        rec("c", "r3", c, "Mon, 02 Jun 2025 12:00:00 GMT", c, station=None),
        rec("d", "r4", c, "Mon, 02 Jun 2025 12:00:00 GMT", c, station=None),
        rec("e", "r5", "Mon, 02 Jun 2025 11:05:00 GMT", "Mon, 02 Jun 2025 12:00:00 GMT", "Mon, 02 Jun 2025 11:05:00 GMT"),
    ]
    out = {r["sessionID"]: r for r in ops.processed_sessions(raw_rows(spark, rows)).collect()}
    assert out["a"]["queue_length_proxy"] == 2 and out["a"]["isCongested"] == 1
    assert out["e"]["queue_length_proxy"] == 1 and out["e"]["isCongested"] == 0
    assert out["a"]["daily_sessions"] == 3
    assert out["c"]["queue_length_proxy"] is None and out["c"]["isCongested"] == 0 and out["c"]["daily_sessions"] is None
    assert out["a"]["price_sensitivity"] == pytest.approx(1 / (115 / 60))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cleaning_matches_sql(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    expected = duckdb_views(base).execute((SQL / "session_cleaning.sql").read_text()).df()
    got = jobs.session_cleaning(spark, base).toPandas()
    assert_frames_match(got, expected, ["sessionID"])


def test_upsert_equals_rebuild(spark, data_dir, tmp_path):
    raw = jobs.read_charge_sessions(spark, f"{data_dir}/sf0.001")
    part = F.pmod(F.xxhash64("record_id"), F.lit(2))
    store = str(tmp_path / "store")
    jobs.merge_session_delivery(spark, store, raw.where(part == 1))
    jobs.merge_session_delivery(spark, store, raw.where(part == 0))
    merged = jobs.merge_session_delivery(spark, store, raw.where(part == 0))
    rebuilt = ops.processed_sessions(raw)
    assert merged.count() == rebuilt.count()
    assert merged.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(merged).count() == 0


def test_upsert_cleans_a_delivery_once(spark, tmp_path, monkeypatch):
    c = "Mon, 02 Jun 2025 10:00:00 GMT"
    raw = raw_rows(spark, [rec(i, f"r{i}", c, "Mon, 02 Jun 2025 12:00:00 GMT", c) for i in "abc"])
    cleaned, clean = spark.sparkContext.accumulator(0), ops.clean_sessions

    def counted(rows):
        for row in rows:
            cleaned.add(1)
            yield row

    def counting(rows, s):
        out = clean(rows, s)
        return spark.createDataFrame(out.rdd.mapPartitions(counted), out.schema)

    monkeypatch.setattr(ops, "clean_sessions", counting)
    for _ in range(2):
        merged = jobs.merge_session_delivery(spark, str(tmp_path / "store"), raw)
    assert merged.count() == 3 and cleaned.value == 6


def test_durations_ignore_session_time_zone(spark):
    # A made-up session across the US daylight-saving change of 9 March 2025.
    raw = raw_rows(spark, [rec("z", "r1", "Sun, 09 Mar 2025 01:30:00 GMT", "Sun, 09 Mar 2025 03:30:00 GMT", "Sun, 09 Mar 2025 02:30:00 GMT")])
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = ops.clean_sessions(raw).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["session_duration_hr"] == 2.0 and row["charging_duration_hr"] == 1.0
