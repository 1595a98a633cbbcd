from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kilowatt.functions.histogram import equal_width_histogram
from kilowatt.operators import panel as ops
from kilowatt.operators.ranking import global_row_number
from kilowatt.plans import panel as jobs
from kilowatt.sources.tables import read_grid_info, read_metrics, read_tick_calendar
from tests.conftest import assert_frames_match, duckdb_views

SQL = Path(__file__).resolve().parents[1] / "kilowatt" / "plans" / "sql"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_panel_matches_sql(spark, data_dir, scale):
    base = f"{data_dir}/{scale}"
    expected = duckdb_views(base).execute((SQL / "panel_alignment.sql").read_text()).df()
    got = jobs.load_panel(spark, base).toPandas()
    assert_frames_match(got, expected, ["timestamp_idx", "gridID"])


def test_rolling_window_counts_rows(spark):
    rows = [(i, 1, float(i) if i != 3 else None) for i in range(1, 41)]
    df = spark.createDataFrame(rows, "timestamp_idx int, gridID long, volume double").withColumn(
        "timestamp", F.timestamp_seconds(F.col("timestamp_idx") * 300).cast("timestamp_ntz")
    )
    out = {r["timestamp_idx"]: r["rolling_3h_volume"] for r in ops.rolling_volume(df).collect()}
    assert out[1] == 1.0
    assert out[4] == pytest.approx((1 + 2 + 4) / 3)
    assert out[40] == pytest.approx(sum(range(5, 41)) / 36)


def test_global_row_number_matches_window(spark):
    from pyspark.sql import Window

    df = spark.range(2000).select((F.col("id") % 37).alias("k"), (F.col("id") * 7919 % 1000).alias("v"), "id")
    got = global_row_number(df, "k", [F.col("v"), F.col("id")], "r")
    exp = df.withColumn("e", F.row_number().over(Window.orderBy("k", "v", "id")))
    assert got.join(exp, "id").where(F.col("r") != F.col("e")).count() == 0


def test_histogram_bins(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (0.5,), (0.999,), (None,)], "v double")
    h = equal_width_histogram(df, F.col("v"), 4).orderBy("bin").collect()
    assert [r["row_count"] for r in h] == [1, 0, 1, 2]
    assert h[-1]["bin_upper"] == 1.0
    same = equal_width_histogram(spark.createDataFrame([(2.0,), (2.0,)], "v double"), F.col("v"), 2).orderBy("bin").collect()
    assert [(r["bin_lower"], r["row_count"]) for r in same] == [(1.5, 0), (2.0, 2)]


def test_unpivot_round_trip(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    cells = read_metrics(spark, base)["occupancy"].dropDuplicates(["tick", "grid"])
    cells = cells.withColumn("value", F.when(~F.isnan("value"), F.col("value")))
    wide = cells.groupBy("tick").pivot("grid").agg(F.first("value"))
    long = ops.unpivot_metric(wide)
    assert long.count() == wide.count() * (len(wide.columns) - 1)
    back = long.where(F.col("value").isNotNull())
    assert back.exceptAll(cells.where(F.col("value").isNotNull())).count() == 0
    assert back.count() == cells.where(F.col("value").isNotNull()).count()


def test_append_equals_rebuild(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    cal, grids, metrics = read_tick_calendar(spark, base), read_grid_info(spark, base), read_metrics(spark, base)
    path = str(tmp_path / "panel")
    jobs.run_panel_alignment(spark, {m: d.where(F.col("tick") <= 150) for m, d in metrics.items()}, cal, grids, path)
    late = {m: d.where(F.col("tick") > 150) for m, d in metrics.items()}
    jobs.append_to_panel(spark, path, late, cal, grids)
    appended = jobs.append_to_panel(spark, path, late, cal, grids)
    full = ops.build_panel(metrics, cal, grids)
    assert appended.count() == full.count()
    assert appended.exceptAll(full).count() == 0
