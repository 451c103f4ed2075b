"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

RAW = ("v_questions", "v_answers", "v_users", "v_tags")


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def compare(df: DataFrame, sql: str, root: str, max_diff: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows, as a bag; empty when equal."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(sql, root)
    problems = []
    if scols != dcols:
        problems.append(f"columns differ: spark={scols} sql={dcols}")
        return problems
    s = Counter(tuple(_norm(v) for v in r) for r in srows)
    d = Counter(tuple(_norm(v) for v in r) for r in drows)
    if s != d:
        only_s = list((s - d).elements())
        only_d = list((d - s).elements())
        problems.append(f"rows differ: spark={len(srows)} sql={len(drows)} "
                        f"only_spark={len(only_s)} only_sql={len(only_d)}")
        for r in only_s[:max_diff]:
            problems.append(f"  spark: {r}")
        for r in only_d[:max_diff]:
            problems.append(f"  sql:   {r}")
    return problems
