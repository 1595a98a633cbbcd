import os

from pyspark.sql import functions as F

from kilowatt.functions.exprs import gmt_timestamp
from kilowatt.operators import sessions as ops
from kilowatt.plans import reports, sessions
from kilowatt.sources.schemas import TABLE_SCHEMAS
from kilowatt.sources.tables import read_charge_sessions, read_table


def test_time_text_must_match_to_its_end(spark):
    texts = ["Wed, 25 Jun 2025 11:08:04 GMT", "Wed, 25 Jun 2025 11:08:04 GMT\n", "Wed, 25 Jun 2025 11:08:60 GMT", "Wed, 25 Jun 2025 24:00:00 GMT"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(gmt_timestamp("t").alias("at")).collect()
    assert [r.at is None for r in rows] == [False, True, True, True]


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "cells.csv").write_text("grid,tick,value\n102,7,1.5\n")
    row = read_table(spark, str(tmp_path / "cells.csv"), TABLE_SCHEMAS["grid_price"], "csv").first()
    assert (row.tick, row.grid, row.value) == (7, 102, 1.5)


def test_csv_text_of_another_type_is_null(spark, tmp_path):
    (tmp_path / "cells.csv").write_text("tick,grid,value\n7,102,n/a\nlate,102,2.5\n,x,\n")
    rows = read_table(spark, str(tmp_path / "cells.csv"), TABLE_SCHEMAS["grid_price"], "csv").collect()
    assert sorted(map(tuple, rows), key=str) == [(7, 102, None), (None, 102, 2.5), (None, None, None)]


def test_corrections_that_empty_a_date_equal_a_rebuild(spark, data_dir, tmp_path):
    """Made-up corrections drop the only session of one date and move that of another."""
    base = os.path.join(data_dir, "sf0.001")
    raw = read_charge_sessions(spark, base)
    clean = sessions.load_processed_sessions(spark, base)
    ids = [r.id for r in clean.groupBy("date").agg(F.min("sessionID").alias("id")).orderBy("date").limit(4).collect()]
    first = spark.createDataFrame(raw.where(F.col("sessionID").isin(ids)).collect(), raw.schema)
    later = {"record_id": F.concat(F.lit("new-"), "record_id"), "modifiedAt": F.lit("Mon, 01 Dec 2025 00:00:00 GMT")}
    dropped = first.where(F.col("sessionID") == ids[0]).withColumns(later | {"kWhDelivered": F.lit(None).cast("double")})
    moved = first.where(F.col("sessionID") == ids[1]).withColumns(
        later
        | {
            "connectionTime": F.lit("Tue, 02 Dec 2025 08:00:00 GMT"),
            "disconnectTime": F.lit("Tue, 02 Dec 2025 12:00:00 GMT"),
            "doneChargingTime": F.lit("Tue, 02 Dec 2025 10:00:00 GMT"),
        }
    )
    store = str(tmp_path / "store")
    sessions.merge_session_delivery(spark, store, first)
    got = sessions.merge_session_delivery(spark, store, dropped.unionByName(moved))
    expected = ops.processed_sessions(first.unionByName(dropped).unionByName(moved))
    assert sorted(map(str, got.collect())) == sorted(map(str, expected.select(*got.columns).collect()))
    assert got.count() == 3


def test_files_of_a_date_do_not_overlap(spark, data_dir, tmp_path):
    raw = read_charge_sessions(spark, os.path.join(data_dir, "sf0.001"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = sessions.run_session_preprocessing(spark, raw, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    files = out.groupBy("date", F.input_file_name().alias("file")).agg(F.min("connectionTime").alias("start"), F.max("connectionTime").alias("end"))
    rows = sorted(files.collect(), key=lambda r: (r.date, r.start, r.end))
    assert all(a.end <= b.start for a, b in zip(rows, rows[1:], strict=False) if a.date == b.date)


def test_columns_that_files_lack_are_reported(spark, data_dir, tmp_path):
    base = tmp_path / "tables"
    base.mkdir()
    for table in TABLE_SCHEMAS.keys() - {"grid_info", "charge_sessions"}:
        # The folder is made anew, since a copy would keep the mode of a read-only one.
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet")).write.parquet(str(base / f"{table}.parquet"))
    for table, column in (("grid_info", "CBD"), ("charge_sessions", "kWhDelivered")):
        spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet")).drop(column).write.parquet(str(base / f"{table}.parquet"))
    found = {(r.dataset, r.column_name) for r in reports.required_column_check(spark, str(base)).collect()}
    assert found == {("panel", "CBD"), ("sessions", "kWhDelivered")}
