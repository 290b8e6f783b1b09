"""The measures of the seven rules in long form, and what can be told from an entity's own days.

Every operator here takes rows of one entity, measure and date and needs one shuffle by entity and
measure, whose groups hold at most one row a day.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemart.config import DEFAULT_SETTINGS, Settings
from pulsemart.functions import python_round
from pulsemart.operators import detect

KEY = ["entity_type", "entity_id", "metric_name"]


def metric_days(daily_turnover: DataFrame, daily_usage: DataFrame, friction: DataFrame) -> DataFrame:
    """entity_type, entity_id, metric_name, date and value of every entity-day, with the rule's direction."""
    days = (detect.turnover_days(daily_turnover), detect.usage_days(daily_usage), detect.friction_days(friction))
    parts = []
    for rows, detector in zip(days, detect.DETECTORS, strict=True):
        measures = [
            F.struct(F.lit(r.metric_name).alias("metric_name"), F.lit(r.test).alias("test"), F.col(r.value).cast("double").alias("value"))
            for r in detector.rules
        ]
        entity = F.col(detector.entity).cast("string").alias("entity_id")
        parts.append(rows.select(F.lit(detector.entity_type).alias("entity_type"), entity, "date", F.inline(F.array(*measures))))
    return reduce(DataFrame.unionByName, parts)


def departs(z: Column, sigma: Column | float) -> Column:
    """Whether a score reaches sigma in the direction that the rule in `test` alerts on."""
    return F.when(F.col("test") == "both", F.abs(z) >= sigma).when(F.col("test") == "drop", z <= -sigma).otherwise(z >= sigma)


def _history(days: int):
    return Window.partitionBy(*KEY).orderBy(F.unix_date("date")).rangeBetween(-days, -1)


# Counts that never varied.

#: Chances of a normal value beyond 4, 3, 2.5 and 2 standard deviations.
CRITICAL, HIGH, MEDIUM, LOW = 0.00003167, 0.00135, 0.00621, 0.02275
COUNT_RULES = ("tx_count", "session_count", "friction_event_count")


def _tail(v: Column, m: Column, n: Column) -> Column:
    """The chance of a count as far from m as v, if all n + 1 days are alike.

    Given the total of all days, v is binomial. The first term comes from logarithms, the others from
    their ratio to the one before, away from the mean, so none is lost to rounding.
    """
    rest = n * m
    fewer = F.least(v, rest)
    ways = F.aggregate(F.sequence(F.lit(1), F.greatest(fewer, F.lit(1))), F.lit(0.0), lambda a, i: a + F.log((v + rest - fewer + i) / i))
    ways = F.when(fewer > 0, ways).otherwise(0.0)
    first = F.exp(ways - v * F.log(n + 1.0) + rest * F.log(n / (n + 1.0)))
    start = F.struct(first.alias("term"), first.alias("total"))

    def add(a: Column, ratio: Column) -> Column:
        term = a["term"] * ratio
        return F.struct(term.alias("term"), (a["total"] + term).alias("total"))

    more = F.aggregate(F.sequence(F.lit(0), F.greatest(rest, F.lit(1)) - 1), start, lambda a, i: add(a, (rest - i) / (v + i + 1) / n), lambda a: a["total"])
    less = F.aggregate(F.sequence(F.lit(0), F.greatest(v, F.lit(1)) - 1), start, lambda a, i: add(a, (v - i) / (rest + i + 1) * n), lambda a: a["total"])
    return F.when(v > m, F.when(rest > 0, more).otherwise(first)).otherwise(F.when(v > 0, less).otherwise(first))


def flat_history_alerts(days: DataFrame, first: date, last: date, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Alerts for counts that depart from a history without any spread, by an exact test.

    days: of metric_days. The rules never score such an entity, as its standard deviation is zero. One row
    for each day in [first, last] and count whose chance is at most that of two standard deviations.
    """
    history, value = _history(settings.baseline_days), F.col("value")
    rows = days.where(F.col("metric_name").isin(*COUNT_RULES)).where(F.col("date").between(F.lit(first - timedelta(days=settings.baseline_days)), F.lit(last)))
    flat = rows.select(
        "*", F.count("value").over(history).alias("history_days"), F.min("value").over(history).alias("low"), F.max("value").over(history).alias("high")
    ).where((F.col("date") >= F.lit(first)) & (F.col("history_days") >= settings.min_history_days) & (F.col("low") == F.col("high")) & (value != F.col("low")))
    flat = flat.where(departs(F.signum(value - F.col("low")), 1))
    flat = flat.withColumns({"metric_value": value.cast("bigint"), "usual_value": F.col("low").cast("bigint")})
    p = F.col("p_value")
    severity = F.when(p <= CRITICAL, "critical").when(p <= HIGH, "high").when(p <= MEDIUM, "medium").otherwise("low")
    found = flat.withColumn("p_value", _tail(F.col("metric_value"), F.col("usual_value"), F.col("history_days"))).where(p <= LOW)
    return found.select(F.col("date").alias("metric_date"), *KEY, "metric_value", "usual_value", "history_days", "p_value", severity.alias("severity"))


# Weekday rhythm and trend.

SEASON_DAYS, LEAST_PER_WEEKDAY = 90, 2
#: A smaller spread, as a part of the largest value, is rounding.
LEAST_SPREAD = 1e-6


def seasonal_alerts(days: DataFrame, as_of: date, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Alerts for the day before as_of against a level for each weekday and one trend.

    days: of metric_days. The least-squares fit comes from grouped sums: within the weekdays, the slope is
    the covariance of value and date over the variance of the date. Entities need two history rows on every
    weekday.
    """
    scored = as_of - timedelta(days=1)
    start = as_of - timedelta(days=SEASON_DAYS + 1)
    rows = days.where(F.col("date").between(F.lit(start), F.lit(scored)))
    past, day, value = F.col("date") < F.lit(scored), F.datediff("date", F.lit(start)).cast("double"), F.col("value")
    x, y = F.when(past, day), F.when(past, value)
    n = F.count(x)
    weekdays = rows.groupBy(*KEY, "test", F.dayofweek("date").alias("weekday")).agg(
        n.alias("n"), F.avg(x).alias("x"), F.avg(y).alias("y"), F.max(F.abs(y)).alias("largest"),
        (F.var_pop(x) * n).alias("xx"), (F.var_pop(y) * n).alias("yy"), (F.covar_pop(x, y) * n).alias("xy"),
        F.max(F.when(~past, value)).alias("metric_value"),
    )
    own = F.dayofweek(F.lit(scored)) == F.col("weekday")
    fit = weekdays.groupBy(*KEY, "test").agg(
        F.sum("n").alias("n"), F.min("n").alias("fewest"), F.count("*").alias("weekdays"), F.max("largest").alias("largest"),
        (F.sum("xy") / F.sum("xx")).alias("slope"), (F.sum("yy") - F.sum("xy") * F.sum("xy") / F.sum("xx")).alias("squares"),
        F.max(F.when(own, F.col("x"))).alias("x"), F.max(F.when(own, F.col("y"))).alias("y"), F.max("metric_value").alias("metric_value"),
    ).where((F.col("weekdays") == 7) & (F.col("fewest") >= LEAST_PER_WEEKDAY) & F.col("metric_value").isNotNull())
    fit = fit.withColumns({
        "expected_value": F.col("y") + F.col("slope") * (F.lit(float((scored - start).days)) - F.col("x")),
        "residual_std": F.sqrt(F.greatest(F.col("squares"), F.lit(0.0)) / (F.col("n") - 8)),
    }).where(F.col("residual_std") > LEAST_SPREAD * F.col("largest"))
    fit = fit.withColumn("deviation_sigma", (F.col("metric_value") - F.col("expected_value")) / F.col("residual_std"))
    z = python_round("deviation_sigma", 6)
    return fit.where(departs(z, settings.sigma)).select(
        F.lit(scored).alias("metric_date"), *KEY, "metric_value", "expected_value", "residual_std", "deviation_sigma", detect.severity(z).alias("severity")
    )


# Lasting shifts of level.

LEAST_SIDE, SHIFT_SPREADS = 14, 2
#: Splits whose sums of squares differ by less, as a part of the unsplit sum, are equally good.
TIE = 1e-9


def level_shifts(days: DataFrame) -> DataFrame:
    """The date that best splits each entity's days into two levels, and whether the levels lie apart.

    days: of metric_days. Values are taken from their mean first, so that running sums keep their
    precision. At least LEAST_SIDE days lie on each side; entities with fewer than twice as many give none.
    """
    whole = Window.partitionBy(*KEY)
    ordered = whole.orderBy("date")
    x, n, i = F.col("x"), F.col("n"), F.col("i")
    rows = days.select(
        *KEY, "date", F.avg("value").over(whole).alias("mean"), (F.col("value") - F.avg("value").over(whole)).alias("x"), F.count("value").over(whole).alias("n"),
        F.min("value").over(whole).alias("low"), F.max("value").over(whole).alias("high"),
    ).where((n >= 2 * LEAST_SIDE) & (F.col("high") - F.col("low") >= 1e-10))
    rows = rows.where(python_round("low", 9) != python_round("high", 9))
    before = F.sum("x").over(ordered.rowsBetween(Window.unboundedPreceding, -1)).alias("before")
    rows = rows.select("*", F.row_number().over(ordered).alias("i"), before, F.sum("x").over(whole).alias("total"), F.sum(x * x).over(whole).alias("unsplit"))
    left, right = F.col("before") / (i - 1), (F.col("total") - F.col("before")) / (n - i + 1)
    squares = F.greatest(F.col("unsplit") - F.col("before") * left - (F.col("total") - F.col("before")) * right, F.lit(0.0))
    splits = rows.where((i > LEAST_SIDE) & (n - i + 1 >= LEAST_SIDE)).select(
        *KEY, "date", "n", "unsplit", squares.alias("squares"), (F.col("mean") + left).alias("mean_before"), (F.col("mean") + right).alias("mean_after")
    )
    least = splits.select("*", F.min("squares").over(whole).alias("least")).where(F.col("squares") < F.col("least") + TIE * F.col("unsplit"))
    first = least.groupBy(*KEY).agg(F.min_by(F.struct("date", "mean_before", "mean_after", F.sqrt(F.col("least") / n).alias("spread")), "date").alias("split")).select(*KEY, "split.*")
    apart = F.abs(F.col("mean_after") - F.col("mean_before")) >= SHIFT_SPREADS * F.col("spread")
    return first.select("entity_type", "entity_id", "metric_name", F.col("date").alias("shift_date"), "mean_before", "mean_after", "spread", apart.cast("int").alias("is_shift"))


# Other settings of the rules.


def threshold_backtest(
    days: DataFrame, first: date, last: date, windows: tuple[int, ...] = (30, 90), least_days: tuple[int, ...] = (5, 7),
    sigmas: tuple[float, ...] = (2.0, 2.5, 3.0), settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """How many alerts each rule would have raised in [first, last] under every combination of settings.

    days: of metric_days. All windows are read in one pass. Combinations that raise nothing count 0.
    """
    rows = days.where(F.col("date").between(F.lit(first - timedelta(days=max(windows))), F.lit(last)))
    scores = []
    for n in windows:
        mean, std = F.avg("value").over(_history(n)), F.stddev_pop("value").over(_history(n))
        z = detect.z_score(F.col("value"), mean, std, settings.min_std)
        scores.append(F.struct(F.lit(n).alias("baseline_days"), F.count("value").over(_history(n)).alias("known_days"), z.alias("z")))
    scored = rows.select("metric_name", "entity_id", "date", "test", F.array(*scores).alias("scores")).where(F.col("date") >= F.lit(first))
    scored = scored.select("metric_name", "entity_id", "date", "test", F.inline("scores")).where(F.abs("z") >= min(sigmas) - 1e-6)
    grid = days.sparkSession.createDataFrame(
        [(r.metric_name, n, d, float(s)) for x in detect.DETECTORS for r in x.rules for n in windows for d in least_days for s in sigmas],
        "metric_name string, baseline_days int, min_days int, sigma double",
    )
    choices = F.explode(F.array(*[F.struct(F.lit(d).alias("min_days"), F.lit(float(s)).alias("sigma")) for d in least_days for s in sigmas])).alias("choice")
    raised = scored.select("*", choices).select("*", "choice.*").where((F.col("known_days") >= F.col("min_days")) & departs(python_round("z", settings.compare_places), F.col("sigma")))
    counts = raised.groupBy("metric_name", "baseline_days", "min_days", "sigma").agg(
        F.count(F.lit(1)).alias("alerts_count"), F.count_distinct("entity_id").alias("entities_count"), F.count_distinct("date").alias("days_count")
    )
    return grid.join(counts, ["metric_name", "baseline_days", "min_days", "sigma"], "left").fillna(0, ["alerts_count", "entities_count", "days_count"])
