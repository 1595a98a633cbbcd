import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from kilowatt.operators import panel as panel_ops
from kilowatt.operators import sessions as ops
from kilowatt.sources.tables import read_charge_sessions, read_grid_info, read_metrics, read_tick_calendar
from kilowatt.streaming import panel_stream, session_stream


def slices(df, parts):
    pos = df.withColumn("_pos", F.monotonically_increasing_id())
    pos = pos.withColumn("_part", F.ntile(parts).over(Window.orderBy("_pos")))
    return [pos.where(F.col("_part") == i + 1).drop("_pos", "_part") for i in range(parts)]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_session_stream_restarts_from_checkpoint(spark, data_dir, tmp_path):
    raw = read_charge_sessions(spark, f"{data_dir}/sf0.001")
    parts = slices(raw, 3)
    source, root = str(tmp_path / "source"), str(tmp_path / "stream")
    for p in parts[:2]:
        p.coalesce(1).write.mode("append").parquet(source)
    session_stream.run_session_stream(spark, source, root)
    first = session_stream.current_sessions(spark, root).count()
    parts[2].coalesce(1).write.mode("append").parquet(source)
    # A restart reads only the new file and folds it into the kept state.
    session_stream.run_session_stream(spark, source, root)
    assert same(session_stream.current_sessions(spark, root), ops.clean_sessions(raw))
    assert first > 0
    batch = ops.station_counts(ops.clean_sessions(raw)).where(F.col("stationID").isNotNull())
    counts = batch.groupBy("stationID", "hour_slot").agg(F.count(F.lit(1)).alias("sessions")).withColumn(
        "isCongested", (F.col("sessions") > 1).cast("int")
    )
    assert same(session_stream.current_station_hours(spark, root), counts)


def test_panel_stream_folds_late_cells(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    calendar, grids = read_tick_calendar(spark, base), read_grid_info(spark, base)
    source, root = str(tmp_path / "source"), str(tmp_path / "stream")
    # A tick outside the calendar has no date; its cells count all the same.
    beyond = spark.createDataFrame([(10**6, 100, 3.0)], "tick int, grid long, value double")
    metrics = {m: cells.unionByName(beyond) for m, cells in read_metrics(spark, base).items()}
    for m, cells in metrics.items():
        for p in slices(cells, 3):
            p.coalesce(1).write.mode("append").parquet(os.path.join(source, m))
    panel_stream.run_panel_stream(spark, source, calendar, grids, root)
    expected = panel_stream.hourly_groups(panel_ops.build_panel(metrics, calendar, grids)).select(
        "gridID", "date", "hour", F.col("cells").cast("long"), "mean_util", F.col("congested_cells").cast("long"), "total_volume"
    )
    got = panel_stream.hourly_utilization(spark, root)
    assert got.count() == expected.count()
    assert got.where("date is null").collect() == expected.where("date is null").collect() != []
    diff = got.alias("g").join(expected.alias("e"), ["gridID", "date", "hour"]).where(
        (F.col("g.cells") != F.col("e.cells")) | (F.abs(F.col("g.mean_util") - F.col("e.mean_util")) > 1e-12)
        | (F.abs(F.col("g.total_volume") - F.col("e.total_volume")) > 1e-9)
    )
    assert diff.count() == 0


def test_streams_take_all_arrived_files_in_one_batch(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    calendar, grids, metrics = read_tick_calendar(spark, base), read_grid_info(spark, base), read_metrics(spark, base)
    source, root = str(tmp_path / "cells"), str(tmp_path / "panel")
    revenue = spark.createDataFrame([(h, 100.0 + h) for h in range(24)], "hour int, predicted_revenue double")
    for turn in range(2):
        for m, cells in metrics.items():
            slices(cells, 2)[turn].repartition(3).write.mode("append").parquet(os.path.join(source, m))
        panel_stream.run_panel_stream(spark, source, calendar, grids, root, revenue, files_per_batch=None)
    assert sorted(f for f in os.listdir(f"{root}/hourly") if f.startswith("batch")) == ["batch_id=0", "batch_id=1"]
    hourly = panel_stream.hourly_groups(panel_ops.build_panel(metrics, calendar, grids))
    expected = panel_stream.hourly_tariff_rows(hourly, grids, revenue).drop("mean_util")
    assert same(panel_stream.hourly_tariffs(spark, root).drop("mean_util"), expected)

    raw = read_charge_sessions(spark, base)
    source, root = str(tmp_path / "records"), str(tmp_path / "sessions")
    raw.repartition(5).write.parquet(source)
    session_stream.run_session_stream(spark, source, root, files_per_batch=None)
    assert [f for f in os.listdir(f"{root}/changes") if f.startswith("batch")] == ["batch_id=0"]
    assert same(session_stream.current_sessions(spark, root), ops.clean_sessions(raw))
