import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["purchases", "card_customers", "stroke_patients", "patient_demographics", "patient_health", "patient_feed"]


def data_dir(name: str) -> str:
    """A table folder under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="cohortflow-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("cohortflow-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    return v


def canonical(rows, digits: int = 6):
    """Rows as sorted tuples with floats rounded, for order-insensitive comparison."""
    return sorted((tuple(norm(x, digits) for x in r) for r in rows), key=repr)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="cohortflow-run-")
