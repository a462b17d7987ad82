"""Shared fixtures: one local Spark session, the table folders and a DuckDB comparison."""

from __future__ import annotations

import datetime
import math
import os
import shutil
import tempfile

import duckdb
import pandas as pd
import pytest

from eventide.session import build_session
from eventide.sources.tables import load

TABLES = ["car_readings", "car_positions", "trips", "regular_orders", "vip_orders", "text_lines",
          "word_rows", "sink_outbox"]
ARRIVAL = {"regular_orders": "order_id", "vip_orders": "order_id", "car_readings": "reading_id",
           "car_positions": "point_id", "text_lines": "line_id", "sink_outbox": "record_id"}


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 4, "eventide-tests", tempfile.mkdtemp(prefix="eventide-test-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    """The smallest scale folder."""
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    """The copy of the tables with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer():
            return int(v)
        return float(f"{v:.10g}")
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return pd.Timestamp(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is not None else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, root: str, sql: str):
    """The Spark result equals the DuckDB result as a multiset of rows."""
    got = df.toPandas()
    want = duck(root, sql)
    cols = list(got.columns)
    assert cols == list(want.columns), (cols, list(want.columns))
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), (len(g), len(w))
    for a, b in zip(g, w):
        assert a == b, (a, b)


def in_parts(df, folder, order, parts):
    """Writes ``df`` as up to ``parts`` files in the order of ``order``; returns their names, oldest first."""
    df.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(str(folder))
    names = sorted(n for n in os.listdir(folder) if n.startswith("part-"))
    for age, name in enumerate(names):  # a file stream reads the oldest file first
        os.utime(f"{folder}/{name}", (1_700_000_000 + age, 1_700_000_000 + age))
    return names


def run_with_restart(spark, root, tmp_path, job, tables, **options):
    """``job`` over half of the files of its tables, then from its checkpoint over all, a file per micro-batch."""
    names = {}
    for table in tables:
        names[table] = in_parts(load(spark, root, table), f"{tmp_path}/all/{table}.parquet", ARRIVAL[table], 4)
        os.makedirs(f"{tmp_path}/landing/{table}.parquet")
    for files in (slice(0, 2), slice(2, 4)):
        for table in tables:
            for name in names[table][files]:
                shutil.copy2(f"{tmp_path}/all/{table}.parquet/{name}", f"{tmp_path}/landing/{table}.parquet/{name}")
        got = job(spark, f"{tmp_path}/landing", max_files=1, folder=f"{tmp_path}/job", **options)
    return got
