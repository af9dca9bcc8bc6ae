"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import contextlib
from collections import Counter

import duckdb

LINE_TABLES = ("order_lines", "product_lines", "text_lines")


def duckdb_rows(tables_dir: str, sql: str) -> Counter:
    con = duckdb.connect()
    for name in LINE_TABLES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')"
        )
    return Counter(tuple(r) for r in con.execute(sql).fetchall())


def spark_rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in spark: {only_a}; only in sql: {only_b}"


@contextlib.contextmanager
def session_conf(spark, values: dict):
    """Set session settings for the duration of a block, then restore them."""
    before = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
