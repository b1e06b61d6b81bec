import math
from collections import Counter

import duckdb

TABLES = ("works", "authorships", "raw_works", "landed_files")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def bag(rows):
    return Counter(tuple(norm(x) for x in r) for r in rows)


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def sql_rows(con, sql: str, cols):
    quoted = ", ".join('"' + c + '"' for c in cols)
    return con.execute(f"SELECT {quoted} FROM ({sql}) q").fetchall()


def assert_same_rows(got, expected):
    a, b = bag(got), bag(expected)
    assert a == b, f"only in job: {list((a - b).items())[:5]}; only in SQL: {list((b - a).items())[:5]}"
