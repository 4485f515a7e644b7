"""Helpers of the tests: the table folders, DuckDB over them, and row comparison."""

import math
import os

import duckdb

DATA_DIR = os.environ["TEST_DATA_DIR"]
TABLES = ["charge_lines", "charge_extracts", "price_files", "hospitals", "payers", "procedure_codes", "price_searches", "plan_benefits"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


def duck(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if hasattr(v, "as_tuple"):
        return round(float(v), 6)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same(spark_df, con, sql):
    got = rows_of(spark_df.collect())
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall())
    assert spark_df.columns == cols
    assert len(got) == len(want)
    assert got == want
