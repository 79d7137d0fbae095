import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

PROJECT_TABLES = (
    "access_lines",
    "access_history",
    "ip_ranges",
    "day_video_access_stat",
    "day_video_traffic_stat",
    "day_city_video_stat",
)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="accesslens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("accesslens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.files.openCostInBytes", str(1 << 20))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setCheckpointDir(session.conf.get("spark.checkpoint.dir"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="accesslens-run-")


def duck(folder):
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def normal(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    return value


def rows_of(df):
    return [tuple(normal(v) for v in row) for row in df.collect()]


def sql_rows(con, sql):
    return [tuple(normal(v) for v in row) for row in con.sql(sql).fetchall()]


def same_rows(left, right):
    """Multiset equality, reporting a few differences when unequal."""
    a, b = Counter(left), Counter(right)
    if a == b:
        return True, ""
    only_a = list((a - b).items())[:3]
    only_b = list((b - a).items())[:3]
    return False, f"only left: {only_a}; only right: {only_b}; sizes {len(left)} vs {len(right)}"
