"""Shared fixtures: one local Spark session, the test tables, and DuckDB views over the same files."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from tallyworks.session import build_session
from tallyworks.tables import ParquetTables

ERP_TABLES = [
    "wie_work_orders_b", "wie_wo_status_history", "inv_material_txns", "egp_system_items_b",
    "wie_wo_statuses_tl", "inv_transaction_types_vl", "inv_organization_definitions_v",
    "wis_work_definitions", "report_responses", "etl_registry", "fnd_tables", "fnd_columns",
    "doo_headers_all", "doo_fulfill_lines_all", "wsh_delivery_details",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dir(name: str) -> str:
    """``sf0.001``, ``sf0.01``, ``sf0.1`` or ``odd`` under the test data folder."""
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tallyworks-test-")
    session = build_session(
        master="local[4]", shuffle_partitions=8,
        extra={"spark.driver.memory": "4g", "spark.checkpoint.dir": os.path.join(scratch, "checkpoints")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="tallyworks-scratch-")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def dataset(request):
    return table_dir(request.param)


@pytest.fixture(scope="session")
def tables(spark, dataset):
    return ParquetTables(spark, dataset)


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ERP_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_py"):
        return v.as_py()
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same_rows(spark_df, duck_rel, columns=None):
    """Row count, column names and an order-insensitive comparison of every value."""
    cols = list(spark_df.columns)
    duck_cols = [d[0] for d in duck_rel.description]
    assert cols == duck_cols if columns is None else columns
    left = normalized(spark_df.collect())
    right = normalized(duck_rel.fetchall())
    assert len(left) == len(right)
    assert left == right
