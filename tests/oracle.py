"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, (T.TimestampNTZType, T.DateType)):
            c = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            c = c.cast("long")
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def duck_connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for name in ("trips", "zones", "weather_docs"):
        con.execute(f"create view {name} as select * from read_parquet('{os.path.join(tables_dir, name)}.parquet')")
    return con


def _duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    exprs = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP WITH TIME ZONE"):
            exprs.append(f"epoch_us({q}) as {q}")
        elif t.startswith("TIMESTAMP") or t == "DATE":
            exprs.append(f"strftime(cast({q} as timestamp), '%Y-%m-%d %H:%M:%S') as {q}")
        elif t in ("INTEGER", "BIGINT", "SMALLINT", "TINYINT", "UBIGINT", "UINTEGER", "HUGEINT"):
            exprs.append(f"cast({q} as bigint) as {q}")
        elif t.startswith("DECIMAL"):
            exprs.append(f"cast({q} as double) as {q}")
        else:
            exprs.append(q)
    rows = con.execute(f"select {', '.join(exprs)} from ({sql})").fetchall()
    return list(names), [tuple(r) for r in rows]


def _key(row: tuple) -> tuple:
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{round(v, 6):.6f}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str, ordered: bool = False) -> int:
    """Assert ``df`` holds the same rows as ``sql`` (as a multiset unless ``ordered``)."""
    con = duck_connect(tables_dir)
    names, expected = _duck_rows(con, sql)
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    actual = _spark_rows(df)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        for j, (x, y) in enumerate(zip(a, e)):
            assert _close(x, y), f"row {i} column {names[j]}: spark={x!r} sql={y!r}\n{a}\n{e}"
    return len(actual)
