"""Each query that has reference SQL beside its code must return the same
rows in Spark as the SQL does in DuckDB over the same raw tables."""

import datetime
import decimal
import math
from pathlib import Path

import duckdb
import pytest

from lendwatch.plans import jobs
from lendwatch.sources.tables import RAW_TABLES

SQL_DIR = Path(jobs.__file__).resolve().parent / "sql"
QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def normalise(value):
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        # Ten significant digits: sums of doubles differ in the last bits
        # when the two engines add in different orders.
        return None if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def as_bag(rows):
    return sorted((tuple(normalise(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("delivery", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(spark, data_dir, delivery, name):
    base = f"{data_dir}/{delivery}"
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    want = con.sql((SQL_DIR / f"{name}.sql").read_text()).fetchall()
    got = getattr(jobs, name)(spark, base).collect()
    assert as_bag(got) == as_bag(want)
