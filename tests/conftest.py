import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
# Python workers import the package from the same folder.
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (
        SparkSession.builder.master("local[4]")
        .appName("kilowatt-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.stop()  # only a new context takes this setting
        session = builder.config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="kilowatt-tests-")).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


def duckdb_views(base_dir):
    import duckdb

    con = duckdb.connect()
    for t in ("charge_sessions", "session_deliveries", "grid_info", "grid_occupancy", "grid_price", "grid_duration", "grid_volume", "tick_calendar"):
        con.execute(f"create view {t} as select * from read_parquet('{base_dir}/{t}.parquet')")
    return con


def assert_frames_match(got, expected, keys):
    import numpy as np
    import pandas as pd

    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    g = got.sort_values(keys, na_position="first").reset_index(drop=True)
    e = expected[list(got.columns)].sort_values(keys, na_position="first").reset_index(drop=True)
    for c in got.columns:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            assert np.allclose(a.astype(float), b.astype(float), rtol=1e-9, atol=1e-9, equal_nan=True), c
        else:
            norm = {"NaT": "None", "nan": "None", "<NA>": "None"}
            assert (a.astype(str).replace(norm).values == b.astype(str).replace(norm).values).all(), c
