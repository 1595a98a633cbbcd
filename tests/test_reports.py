from kilowatt.plans import panel, reports, sessions


def test_exploratory_reports_write_every_table(spark, data_dir, tmp_path):
    base = f"{data_dir}/sf0.001"
    s, p = sessions.load_processed_sessions(spark, base), panel.load_panel(spark, base)
    index = {r["report"]: r for r in reports.run_exploratory_reports(s, p, str(tmp_path / "reports")).collect()}
    expected = set(reports.SESSION_REPORTS) | set(reports.PANEL_REPORTS) | {"zone_and_flag_totals"}
    assert set(index) == expected
    assert index["sessions_by_hour"]["rows"] == reports.sessions_by_hour(spark, base).count()
    assert index["utilization_heatmap"]["rows"] == reports.utilization_heatmap(spark, base).count()
    assert index["energy_distribution"]["rows"] == 50
    written = {r["stationID"]: r for r in spark.read.parquet(index["station_summary"]["path"]).collect()}
    direct = {r["stationID"]: r for r in reports.station_summary(spark, base).collect()}
    assert written.keys() == direct.keys()
    for key, row in direct.items():
        got = written[key]
        assert (got["sessions"], got["rank"], got["active_days"], got["congested_sessions"]) == (
            row["sessions"], row["rank"], row["active_days"], row["congested_sessions"]
        )
        for c in ("total_kwh", "total_revenue", "mean_util", "total_idle_cost"):
            assert abs(got[c] - row[c]) <= 1e-9 * max(1.0, abs(row[c])), (key, c)


def test_required_columns_report_missing_names(spark, data_dir):
    from kilowatt.sources.checks import missing_column_report

    base = f"{data_dir}/sf0.001"
    p = panel.load_panel(spark, base).drop("volume", "gridID")
    s = sessions.load_processed_sessions(spark, base).withColumnRenamed("hour", "Hour")
    rows = sorted(tuple(r) for r in missing_column_report(spark, p, s).collect())
    assert rows == [("panel", "gridID"), ("panel", "volume"), ("sessions", "hour")]
    assert missing_column_report(spark, panel.load_panel(spark, base), sessions.load_processed_sessions(spark, base)).count() == 0
