"""Each job that has reference SQL returns the same rows as DuckDB running that SQL on the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd
import pytest

from tessera.plans.marketplace import build, queries as market_queries, reports
from tessera.plans.reference_sql import reference_sql
from tessera.plans.requests import queries as request_queries, warehouse

from tables_folder import data_root

MODULES = (market_queries, reports, build, request_queries, warehouse)
SQL = reference_sql()


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def normalize(value):
    if value is None or (not isinstance(value, (list, tuple, dict)) and pd.isna(value)):
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if hasattr(value, "to_pydatetime"):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "item"):
        return value.item()
    return value


def sort_key(row):
    return tuple((v is None, str(round(v, 6)) if isinstance(v, float) else str(v)) for v in row)


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    root = data_root("sf0.01")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, duck, name):
    got = job(name)(spark, data_root("sf0.01"))
    cols = got.columns
    expected = duck.execute(SQL[name]).df()
    assert set(cols) == set(expected.columns), name
    rows_got = [tuple(normalize(r[c]) for c in cols) for r in got.collect()]
    rows_exp = [tuple(normalize(v) for v in rec) for rec in expected[cols].itertuples(index=False)]
    assert rows_got, f"{name} returned no rows"
    assert len(rows_got) == len(rows_exp), name
    for g, e in zip(sorted(rows_got, key=sort_key), sorted(rows_exp, key=sort_key)):
        assert all(same(x, y) for x, y in zip(g, e)), (name, g, e)
