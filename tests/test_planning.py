"""Station load, delivery reports, diversion, elasticity and day-ahead plans on small made-up rows."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kilowatt.operators import capacity, forecast, stations, versions
from kilowatt.operators.elasticity import estimated_elasticity
from kilowatt.operators.sessions import clean_sessions
from kilowatt.plans.planning import tariff_plan
from kilowatt.sources.tables import read_charge_sessions, read_session_deliveries

START = datetime(2025, 3, 1)


def test_load_curve_equals_a_second_by_second_count(spark):
    draw = np.random.default_rng(5)
    rows = []
    for i in range(60):
        a = int(draw.integers(0, 20_000))
        b = a + int(draw.choice([1, 600, 3600, 7200, 86_400, int(draw.integers(1, 9000))]))
        rows.append((f"st-{i % 3}", a, int(draw.choice([a, b, (a + b) // 2])), b, float(i)))
    rows += [("edge", 0, 0, 3600, 5.0), ("edge", 3600, 7200, 7200, 7.0), (None, 0, 10, 20, 1.0)]
    at = lambda s: START + timedelta(seconds=s)
    table = [(station, at(a), at(d), at(b), kwh) for station, a, d, b, kwh in rows]
    clean = spark.createDataFrame(table, "stationID string, connectionTime timestamp_ntz, doneChargingTime timestamp_ntz, disconnectTime timestamp_ntz, kWhDelivered double")
    got = {(r.stationID, r.hour_slot): r for r in stations.load_curve(clean).collect()}
    cars, charging, energy = {}, {}, {}
    for station, a, d, b, kwh in rows:
        if station is None:
            continue
        for counts, end in ((cars, b), (charging, d)):
            counts.setdefault(station, np.zeros(110_000, int))[a:end] += 1
        share = energy.setdefault(station, np.zeros(110_000))
        share[a : max(d, a + 1)] += kwh / max(d - a, 1)
    expected = {(s, at(h * 3600)): h for s, present in cars.items() for h in range(30) if present[h * 3600 : h * 3600 + 3600].any()}
    assert got.keys() == expected.keys()
    for key, hour in expected.items():
        inside, row = slice(hour * 3600, hour * 3600 + 3600), got[key]
        assert (row.connected_seconds, row.peak_connected) == (cars[key[0]][inside].sum(), cars[key[0]][inside].max())
        assert row.charging_seconds == charging[key[0]][inside].sum()
        assert row.kwh == pytest.approx(energy[key[0]][inside].sum(), abs=1e-6)


def test_a_session_arrives_in_each_hour_and_leaves_once(spark):
    columns = ("2025-01-06 08:30:00", "2025-01-06 09:00:00", "2025-01-06 11:10:00")
    clean = spark.range(1).select(
        F.lit("s").alias("stationID"), F.lit(4.0).alias("kWhDelivered"),
        *[F.lit(t).cast("timestamp_ntz").alias(c) for c, t in zip(("connectionTime", "doneChargingTime", "disconnectTime"), columns)],
    )
    assert sorted((r.second, r.cars, r.connected) for r in stations.hourly_events(clean).collect()) == [
        (0, 1, 600), (0, 1, 3600), (0, 1, 3600), (600, -1, 0), (1800, 1, 1800),
    ]



def test_delivery_report_equals_a_replay(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    raw = read_charge_sessions(spark, base)
    lines = read_session_deliveries(spark, base)
    extra = spark.createDataFrame([(10**9, 10**6, "nobody's"), (10**9 + 1, 10**6, "nobody's")], lines.schema)
    got = {r.delivery_id: r for r in versions.delivery_report(lines.unionByName(extra), raw.unionByName(raw)).collect()}
    records = {r.record_id: r for r in versions.judged_records(raw).collect()}
    order = lambda v: (v.modified is not None, v.modified or START, v.record_id)
    seen, chosen, delivered_in, report = set(), {}, {}, {}
    for line in sorted(lines.unionByName(extra).collect(), key=lambda r: (r.delivery_id, r.line_id)):
        counts = report.setdefault(line.delivery_id, dict.fromkeys(("lines", "unknown_records", "repeats", "superseded", "corrections", "newly_kept", "newly_dropped"), 0) | {"before": {}})
        counts["lines"] += 1
        if line.record_id not in records:
            counts["unknown_records"] += 1
        elif line.record_id in seen:
            counts["repeats"] += 1
        else:
            seen.add(line.record_id)
            delivered_in[line.record_id] = line.delivery_id
            session, version = records[line.record_id].sessionID, records[line.record_id].version
            counts["before"].setdefault(session, chosen.get(session))
            chosen[session] = max(chosen.get(session, version), version, key=order)
            counts.setdefault("after", {})[session] = chosen[session]
    last = {v.record_id for v in chosen.values()}
    for record, delivery in delivered_in.items():
        report[delivery]["superseded"] += record not in last
    for counts in report.values():
        before, after = counts.pop("before"), counts.pop("after", {})
        changed = [(before[s], after[s]) for s in after if before[s] is not None and before[s] != after[s]]
        counts |= {"corrections": len(changed), "newly_kept": sum(b.kept > a.kept for a, b in changed), "newly_dropped": sum(b.kept < a.kept for a, b in changed)}
    assert {k: {c: r[c] for c in report[k]} for k, r in got.items()} == report
    assert sum(r["lines"] - r["unknown_records"] - r["repeats"] - r["superseded"] for r in report.values()) == len(chosen)


def test_restatements_equal_a_full_clean_after_each_delivery(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    raw, lines = read_charge_sessions(spark, base).cache(), read_session_deliveries(spark, base)
    delivered = lines.where("delivery_id is not null").select("delivery_id", "record_id").distinct().cache()
    days = sorted(r.delivery_id for r in delivered.select("delivery_id").distinct().collect())[:6]
    got = {(r.delivery_id, r.month): r[2:] for r in versions.revenue_restatements(lines.where(F.col("delivery_id") <= days[-1]), raw.unionByName(raw)).collect()}
    expected, before = {}, {}
    for day in days:
        known = raw.join(delivered.where(F.col("delivery_id") <= day), "record_id", "left_semi")
        after = {r.sessionID: (r.connectionTime.date().replace(day=1), 15 * r.kWhDelivered) for r in clean_sessions(known).collect()}
        for month in {m for m, _ in [*before.values(), *after.values()]}:
            old, new = ({k: v for k, (m, v) in known.items() if m == month} for known in (before, after))
            added, removed, revised = new.keys() - old.keys(), old.keys() - new.keys(), {k for k in old.keys() & new.keys() if old[k] != new[k]}
            if added or removed or revised:
                expected[day, month] = (len(added), len(removed), len(revised), sum(new[k] for k in added), sum(new.values()))
        before = after
    assert got.keys() == expected.keys() and len(got) > 3
    for key, row in expected.items():
        assert got[key] == pytest.approx(row, abs=1e-6), key


def test_charging_moves_out_of_the_peak_hours(spark):
    """Sessions that reach the peak from before, lie in it, leave no choice, take no time, or last a day."""
    draw = np.random.default_rng(8)
    rows = [(12, 15, 20), (14, 15, 17), (14, 17, 18), (14, 14, 19), (17.5, 40, 41.5), (0, 0.5, 24), (18, 18.25, 19)]
    for _ in range(40):
        a, d, b = sorted(draw.uniform(0, 24, 3))
        rows.append((a, d, b))
    rows = [(str(i), "st", *(round(3600 * h) for h in row), float(i + 1)) for i, row in enumerate(rows)] + [("n", None, 0, 5, 9, 1.0)]
    at = lambda s: START + timedelta(seconds=s)
    clean = spark.createDataFrame(
        [(i, station, at(a), at(d), at(b), kwh) for i, station, a, d, b, kwh in rows],
        "sessionID string, stationID string, connectionTime timestamp_ntz, doneChargingTime timestamp_ntz, disconnectTime timestamp_ntz, kWhDelivered double",
    )
    periods = stations.off_peak_periods(clean)
    zero = int((START - datetime(1970, 1, 1)).total_seconds())
    planned = {}
    for r in periods.collect():
        planned.setdefault(r.sessionID, []).extend(range(r.start - zero, r.end - zero))
    actual, moved = np.zeros(48), np.zeros(48)
    for i, station, a, d, b, kwh in rows[:-1]:
        chosen = sorted(sorted(range(a, b), key=lambda s: (13 <= s // 3600 % 24 < 18, s))[: d - a])
        assert sorted(planned[i]) == chosen, i
        for load, seconds in ((actual, range(a, d)), (moved, chosen)):
            np.add.at(load, np.array(seconds or [a]) // 3600, kwh / max(d - a, 1))
    got = {int((r.hour_slot - START).total_seconds()) // 3600: (r.actual_kwh, r.planned_kwh) for r in stations.planned_load(clean, periods).collect()}
    assert got.keys() == set(np.flatnonzero(actual + moved))
    for hour, loads in got.items():
        assert loads == pytest.approx((actual[hour], moved[hour]), abs=1e-6)


@pytest.mark.parametrize("first_look, kept", [(2, 100), (1, 3)])
def test_nearest_capacity_equals_a_full_search(spark, first_look, kept):
    draw = np.random.default_rng(6)
    places = [(g, float(draw.uniform(-80, 80)), float(draw.uniform(-180, 180))) for g in range(18)]
    places += [(18, *places[3][1:]), (19, float("nan"), 0.0), (20, 0.0, float("inf"))]
    states = [(1, 0, 10.0), (0, 1, 2.0), (0, 1, None), (0, 0, 5.0)]
    rows = [(t, g, *states[draw.choice(4, p=[0.5, 0.2, 0.1, 0.2])], 10 if draw.random() < 0.9 else 0, la, lon) for t in range(25) for g, la, lon in places]
    rows += [(99, g, 1, 0, 10.0, 10, la, lon) for g, la, lon in places]
    panel = spark.createDataFrame(rows, "timestamp_idx int, gridID long, is_congested int, is_underutilized int, occupancy double, count int, la double, lon double")
    grids = spark.createDataFrame(places, "grid long, la double, lon double")
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    got = {(r.timestamp_idx, r.gridID): r[2:] for r in capacity.nearest_spare_capacity(panel, grids, first_look, kept).collect()}

    def km(a, b):
        (la, lon), (lb, mb) = np.radians(a), np.radians(b)
        return 6371 * np.arctan2(np.hypot(np.cos(lb) * np.sin(mb - lon), np.cos(la) * np.sin(lb) - np.sin(la) * np.cos(lb) * np.cos(mb - lon)), np.sin(la) * np.sin(lb) + np.cos(la) * np.cos(lb) * np.cos(mb - lon))

    busy = [r for r in rows if r[2]]
    assert len(got) == len(busy)
    for t, g, *_, la, lon in busy:
        free = [(round(km((la, lon), r[6:]), 6), r[1], r[5] - r[4]) for r in rows if r[0] == t and r[3] and r[4] is not None and r[5] > 0 and np.isfinite(r[6:]).all()]
        best = min(free) if free and np.isfinite([la, lon]).all() else None
        near, distance, chargers = got[t, g]
        assert (near, chargers) == (best[1:] if best else (None, None))
        assert distance == (pytest.approx(best[0], abs=1e-5) if best else None)


def test_elasticity_equals_least_squares_and_ignores_the_price_unit(spark):
    draw = np.random.default_rng(7)
    rows = []
    for i in range(600):
        grid, hour = i % 3, i % 4
        price = 1.0 if grid == 2 else round(float(draw.choice([0.8, 1.0, 1.3])), 2)
        rows.append((grid, hour, 0, 3.0, price, float(np.clip(0.5 + hour / 20 - 0.2 * price + draw.normal() * 0.02, 0, 1)), START, 8))
    rows.append((7, 0, 0, None, 1.0, 0.5, START, 8))
    panel = spark.createDataFrame(rows, "gridID long, hour int, is_weekend int, occupancy double, price double, charger_util_rate double, timestamp timestamp_ntz, count int")
    got = {r.gridID: r for r in estimated_elasticity(panel).collect()}
    assert set(got) == {0, 1, 2, None}
    assert tuple(got[2])[1:] == (0, 0, None, None)
    for grid, members in ((0, [0]), (1, [1]), (None, [0, 1])):
        used = [r for r in rows if r[0] in members]
        groups = sorted({r[:2] for r in used})
        design = np.array([[r[4], *[r[:2] == g for g in groups]] for r in used], float)
        u, p = np.array([r[5] for r in used]), design[:, 0]
        slope = np.linalg.lstsq(design, u, rcond=None)[0]
        rest = ((u - design @ slope) ** 2).sum() / (len(u) - len(groups) - 1)
        error = np.sqrt(rest * np.linalg.inv(design.T @ design)[0, 0])
        assert got[grid].rows_used == len(used) and got[grid].groups_used == len(groups)
        assert got[grid].elasticity == pytest.approx(slope[0] * p.mean() / u.mean())
        assert got[grid].std_error == pytest.approx(error * p.mean() / u.mean())
    dearer = {r.gridID: r.elasticity for r in estimated_elasticity(panel.withColumn("price", F.col("price") * 7)).collect()}
    assert dearer == {g: r.elasticity and pytest.approx(r.elasticity) for g, r in got.items()}


@pytest.fixture(scope="module")
def fortnight(spark):
    """Two districts over 14 days, busier on working days, and one that opens on the last day."""
    draw = np.random.default_rng(8)
    rows = []
    for day in range(14):
        for hour in range(24):
            moment = START + timedelta(days=day, hours=hour)
            weekend = int(moment.weekday() >= 5)
            for grid in (1, 2, 3) if day == 13 else (1, 2):
                level = 0.3 + 0.2 * grid * (not weekend) + hour / 100 + draw.normal() * 0.03
                rows.append((moment, moment.date(), grid, hour, weekend, float(np.clip(level, 0, 1)), 10))
    return spark.createDataFrame(rows, "timestamp timestamp_ntz, date date, gridID long, hour int, is_weekend int, charger_util_rate double, count int").persist()


def test_forecasts_beat_yesterday_and_cover_new_districts(spark, fortnight):
    hourly = spark.createDataFrame([(8, 500.0)], "hour int, predicted_revenue double")
    plan = tariff_plan(fortnight, hourly).toPandas()
    assert len(plan) == 24 * (2 * 3 + 1) and plan.date.nunique() == 3
    assert plan.forecast_util.between(0, 1).all()
    levels = {(r.date, r.gridID, r.hour): r.charger_util_rate for r in fortnight.collect()}
    before = [levels.get((r.date - timedelta(days=1), r.gridID, r.hour)) for r in plan.itertuples()]
    known = plan.assign(before=before).dropna()
    rmse = lambda column: ((known[column] - known.actual_util) ** 2).mean() ** 0.5
    assert len(known) == 24 * 2 * 3 and rmse("forecast_util") < rmse("before")
    assert {(r.pricing_action, r.rule_tariff_kwh) for r in plan.itertuples() if r.forecast_util > 0.8 and r.hour == 8} <= {("surge", 21.0)}


def test_a_days_telemetry_changes_no_forecast_up_to_it(fortnight):
    day = START.date() + timedelta(days=12)
    changed = fortnight.withColumn("charger_util_rate", F.when(F.col("date") == F.lit(day), 0.01).otherwise(F.col("charger_util_rate")))
    first, second = (
        {(r.date, r.gridID, r.hour): r.forecast_util for r in forecast.day_ahead_forecasts(forecast.hourly_levels(p)).collect()}
        for p in (fortnight, changed)
    )
    assert all(first[k] == second[k] for k in first if k[0] <= day)
    assert any(first[k] != second[k] for k in first if k[0] > day)
