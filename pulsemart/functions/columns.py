"""Column expressions shared by the marts, baselines and rules.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsemart.config import day_start

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _MICROS_PER_DAY).cast("int"))


def yyyymm(d: Column | str) -> Column:
    """Month partition value of a date, for example 202503."""
    d = _col(d)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def year_of(d: Column | str) -> Column:
    return F.year(_col(d)).cast("int")


def ts_in_dates(ts: Column | str, first: date, last: date | None = None) -> Column:
    """`first <= utc_date(ts) <= last`, written on the raw timestamp so Parquet can skip row groups."""
    ts = _col(ts)
    cond = ts >= F.lit(day_start(first))
    if last is not None:
        cond = cond & (ts < F.lit(day_start(last + timedelta(days=1))))
    return cond


def python_round(x: Column | str, places: int) -> Column:
    """Round a double like Python's round(): half to even on the exact binary value.

    Spark's round() and bround() work on the shortest decimal text of the double, so
    round(2.675, 2) gives 2.68 there but 2.67 in Python. The pattern form of
    format_number rounds the exact binary value half to even, which is Python's rule.
    """
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", _col(x).cast("double"), F.lit(pattern)).cast("double")


def fixed(x: Column | str, places: int) -> Column:
    """Text of a double with a fixed number of decimals, as Python's f'{x:.{places}f}'."""
    pattern = "0." + "0" * places if places > 0 else "0"
    return F.call_function("format_number", _col(x).cast("double"), F.lit(pattern))


def money_sum(x: Column | str) -> Column:
    """Exact decimal sum as decimal(18,2); 0.00 when no value is summed."""
    return F.coalesce(F.sum(_col(x)), F.lit(0)).cast("decimal(18,2)")


def exact_mean(x: Column | str) -> Column:
    """Mean of the non-NULL values as a double: the exact sum divided by the count.

    Spark's avg() of a decimal keeps only a few extra places, so the sum is taken
    exactly and divided in double precision. NULL when there is no value.
    """
    x = _col(x)
    return F.try_divide(F.sum(x).cast("double"), F.count(x).cast("double"))


def money_from_double(x: Column | str) -> Column:
    """A double statistic as money: rounded to 6 places, then truncated toward zero to 2."""
    six = fixed(x, 6)
    return F.regexp_extract(six, r"^(-?[0-9]+\.[0-9]{2})", 1).cast("decimal(18,2)")


def count_where(cond: Column) -> Column:
    """Rows where a condition is true (NULL counts as false), as bigint."""
    return F.count_if(cond).cast("bigint")


def safe_ratio(num: Column | str, den: Column | str, default: float = 0.0) -> Column:
    """num / den in doubles, or `default` when den is zero or NULL."""
    return F.coalesce(
        F.try_divide(_col(num).cast("double"), _col(den).cast("double")), F.lit(default)
    )


def key_uuid(*parts: Column | str) -> Column:
    """A UUID-shaped text fixed by a key: the md5 of its parts, grouped 8-4-4-4-12."""
    h = F.md5(F.concat_ws("|", *[_col(p).cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
