"""Daily summaries of payments that add up over any range of dates.

Distinct counterparties and payment sizes can't be added up from daily figures, so each day keeps a
sketch per business: a theta sketch of its counterparties and, by direction, a KLL sketch of its amounts.
Both merge, so a question about a range reads one small row per business and day, never the payments.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemart.config import INFLOW, OUTFLOW
from pulsemart.functions import utc_date
from pulsemart.operators.marts import successful

#: Theta sketches are exact up to 2**14 values; beyond, one standard error is 0.8% of the union.
COUNTERPARTY_BITS = 14
#: KLL sketches of this size are off by less than 0.5% of the ranks.
SIZE_ITEMS = 1000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def daily_counterparties(tx: DataFrame) -> DataFrame:
    """Successful payments and the sketch of their counterparties per UTC date and business.

    NULL is no counterparty; an empty id is one, so ids get a prefix, as sketches pass over empty text.
    """
    return successful(tx).groupBy(utc_date("operation_time").alias("date"), "business_id").agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.theta_sketch_agg(F.concat(F.lit("="), F.col("counterparty_id")), COUNTERPARTY_BITS).alias("counterparties"),
    )


def daily_payment_sizes(tx: DataFrame) -> DataFrame:
    """Successful payments and the sketch of their amounts per UTC date, business and direction."""
    paid = successful(tx).where(F.col("direction").isin(INFLOW, OUTFLOW))
    return paid.groupBy(utc_date("operation_time").alias("date"), "business_id", "direction").agg(
        F.count(F.lit(1)).alias("tx_count"), F.kll_sketch_agg_double(F.col("amount").cast("double"), SIZE_ITEMS).alias("sizes")
    )


def _within(dates: tuple[date, date]) -> Column:
    return F.col("date").between(F.lit(dates[0]), F.lit(dates[1]))


def counterparty_retention(days: DataFrame, earlier: tuple[date, date], later: tuple[date, date]) -> DataFrame:
    """Counterparties that returned, were new or were lost between two ranges of dates, per business.

    days: of daily_counterparties. A date in both ranges counts once in tx_count.
    """
    def union(dates: tuple[date, date]) -> Column:
        return F.theta_union_agg(F.when(_within(dates), F.col("counterparties")), COUNTERPARTY_BITS)

    def size(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch).cast("bigint")

    before, after = F.col("before"), F.col("after")
    return (
        days.where(_within(earlier) | _within(later))
        .groupBy("business_id")
        .agg(F.sum("tx_count").alias("tx_count"), union(earlier).alias("before"), union(later).alias("after"))
        .select(
            "business_id", "tx_count", size(F.theta_intersection(before, after)).alias("returning_count"),
            size(F.theta_difference(after, before)).alias("new_count"), size(F.theta_difference(before, after)).alias("lost_count"),
        )
    )


def payment_sizes(days: DataFrame, businesses: DataFrame, first: date, last: date) -> DataFrame:
    """Payments and quantiles of their amounts by segment and direction, over a range of dates.

    days: of daily_payment_sizes. businesses: the business dimension; '' is the segment of those it lacks.
    """
    known = businesses.select("business_id", "segment")
    merged = (
        days.where(_within((first, last)))
        .join(known, "business_id", "left")
        .groupBy(F.coalesce("segment", F.lit("")).alias("segment"), "direction")
        .agg(F.sum("tx_count").alias("tx_count"), F.kll_merge_agg_double("sizes", SIZE_ITEMS).alias("sizes"))
    )
    quantiles = [F.kll_sketch_get_quantile_double("sizes", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return merged.select("segment", "direction", "tx_count", *quantiles)
