"""Each job with reference SQL returns exactly what DuckDB computes from the same tables."""

import datetime
import decimal
import math
import os

import duckdb
import pytest

from weekmart import jobs
from weekmart.plans.sql import available, reference_sql
from weekmart.sources.tables import TABLES


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def _order(row):
    # Floats differ in their last bits between engines, so order rows by a coarse form of them.
    return repr(tuple(float(f"{v:.4g}") if isinstance(v, float) else v for v in row))


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def utc(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    yield
    spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, utc, data_dir, folder_name, name):
    folder = os.path.join(data_dir, folder_name)
    df = getattr(jobs, name)(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_order)
    res = _duck(folder).execute(reference_sql(name))
    want = sorted((tuple(_norm(x) for x in r) for r in res.fetchall()), key=_order)
    assert [c[0] for c in res.description] == df.columns
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
