"""Compare a Spark result with a DuckDB formulation over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

RAW_TABLES = (
    "business_transactions",
    "service_events",
    "ux_events",
    "funnel_sessions",
    "support_tickets",
    "ticket_arrivals",
    "business_clients",
    "retail_clients",
    "ecosystem_services",
    "funnel_definitions",
)


def data_dir(scale: str) -> str:
    """The folder of one scale factor (sf0.001, sf0.01, sf0.1) or 'odd'."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(
            f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')"
        )
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return v.item()
    return v


def normalize(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return rows


def _sort_key(row):
    return tuple((v is None, str(v) if not isinstance(v, float) else "") for v in row)


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return False
    return a == b


def compare(spark_df, duck_df: pd.DataFrame, keys: list[str] | None = None, tol: float = 1e-9,
            approx: dict[str, float] | None = None) -> list[str]:
    """Differences between a Spark result and DuckDB rows ([] when they agree).

    Rows are matched on the key columns (all non-float columns when keys is None).
    approx maps a column to an absolute tolerance for columns that may differ.
    """
    cols = list(spark_df.columns)
    problems = []
    missing = [c for c in cols if c not in duck_df.columns]
    if missing:
        return [f"columns missing in oracle: {missing}"]
    left = normalize(spark_df.toPandas(), cols)
    right = normalize(duck_df, cols)
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    idx = [cols.index(k) for k in keys] if keys else None

    def key_of(row):
        if idx is not None:
            return tuple(row[i] for i in idx)
        return tuple(v for v in row if not isinstance(v, float))

    lmap, rmap = {}, {}
    for r in left:
        lmap.setdefault(key_of(r), []).append(r)
    for r in right:
        rmap.setdefault(key_of(r), []).append(r)
    for k in sorted(set(lmap) | set(rmap), key=_sort_key):
        lr, rr = lmap.get(k, []), rmap.get(k, [])
        if len(lr) != len(rr):
            problems.append(f"key {k}: {len(lr)} spark rows vs {len(rr)} oracle rows")
            continue
        for a, b in zip(sorted(lr, key=_sort_key), sorted(rr, key=_sort_key)):
            for c, x, y in zip(cols, a, b):
                t = (approx or {}).get(c, tol)
                if not _close(x, y, t):
                    problems.append(f"key {k} column {c}: spark {x!r} oracle {y!r}")
        if len(problems) > 20:
            break
    return problems
