"""Compare a Spark result with a DuckDB result as multisets of rows."""

import datetime as dt
import math
import os
from pathlib import Path

import duckdb

import tickwise

SQL_DIR = Path(tickwise.__file__).resolve().parent / "plans" / "sql"
TABLES = ["symbol_list", "vendor_daily", "quote_messages", "stock_history", "stock_realtime", "stock_analysis"]


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def _cell(v, digits):
    if v is None:
        return "null"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return str(v)
        return f"{round(v, digits):.{digits}f}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, int) and not isinstance(v, bool):
        return str(v)
    return str(v)


def normalize(rows, digits: int = 6) -> list[tuple]:
    return sorted(tuple(_cell(v, digits) for v in r) for r in rows)


def same_rows(spark_cols, spark_rows, duck_cols, duck_rows, digits: int = 6) -> tuple[bool, str]:
    if list(spark_cols) != list(duck_cols):
        return False, f"columns differ: {list(spark_cols)} vs {list(duck_cols)}"
    a, b = normalize(spark_rows, digits), normalize(duck_rows, digits)
    if a == b:
        return True, ""
    sa, sb = set(a), set(b)
    return False, f"{len(a)} vs {len(b)} rows; only spark {sorted(sa - sb)[:4]}; only duckdb {sorted(sb - sa)[:4]}"
