"""DuckDB comparison helpers and the folder of the test tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

from sparkfolio.sources.tables import RAW_TABLES, table_path


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in RAW_TABLES + ["embeddings"]:
        path = table_path(root, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        return v.date().isoformat() if v == pd.Timestamp(v.date()) else v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-6, cols=None):
    """Compare a Spark result with expected rows as multisets, floats within a tolerance."""
    got = spark_df.toPandas()
    cols = cols or list(got.columns)
    assert list(got.columns) == list(expected.columns)[: len(got.columns)] or set(got.columns) == set(expected.columns)
    expected = expected[cols]
    got = got[cols]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"

    def key(row):
        return tuple((0, "") if x is None else (1, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)

    g = sorted((tuple(_norm(x) for x in r) for r in got.itertuples(index=False)), key=key)
    e = sorted((tuple(_norm(x) for x in r) for r in expected.itertuples(index=False)), key=key)
    for a, b in zip(g, e):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, b)
                else:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert x == y or (pd.isna(x) and pd.isna(y)), (a, b)
