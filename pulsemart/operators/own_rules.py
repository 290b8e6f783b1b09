"""Anomaly rules that a user writes as data: any measure of a daily mart, for any of its keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemart.config import DEFAULT_SETTINGS, Settings
from pulsemart.functions import python_round
from pulsemart.operators.detect import Detector, Rule, day_stats, rule_scores, severity


@dataclass(frozen=True)
class OwnRule:
    """A measure of a daily mart, summed per entity and date, and the direction that alerts."""

    name: str
    mart: str
    entity: str
    measure: str
    direction: str

    def __post_init__(self):
        if self.direction not in ("rise", "drop", "both"):
            raise ValueError(f"rule {self.name}: direction is rise, drop or both, not {self.direction!r}")


def parse_rules(config: Mapping) -> tuple[tuple[OwnRule, ...], Settings]:
    """Rules and settings from a mapping, as a JSON file holds it.

    'rules' lists the fields of each OwnRule. 'settings' names fields of Settings; those left out
    keep their defaults.
    """
    rules = tuple(OwnRule(**rule) for rule in config["rules"])
    if len({rule.name for rule in rules}) < len(rules):
        raise ValueError("rule names must differ")
    return rules, replace(DEFAULT_SETTINGS, **config.get("settings", {}))


def detect_own_rules(
    marts: Mapping[str, DataFrame], rules: tuple[OwnRule, ...], as_of: date, settings: Settings
) -> DataFrame:
    """One row per rule and entity whose scored day as_of - 1 departs from its history.

    Rules on the same mart and entity share one pass over that mart.
    """
    groups: dict[tuple[str, str], list[OwnRule]] = {}
    for rule in rules:
        groups.setdefault((rule.mart, rule.entity), []).append(rule)
    found = []
    for (mart, entity), own in groups.items():
        sums = [F.sum(x).alias(x) for x in dict.fromkeys(rule.measure for rule in own)]
        days = marts[mart].groupBy("date", entity).agg(*sums)
        detector = Detector(mart, entity, entity, tuple(Rule(r.name, r.measure, r.direction, "") for r in own))
        fired = rule_scores(day_stats(days, detector, as_of, settings), detector, settings).where("fires")
        found.append(
            fired.select(
                F.col("metric_name").alias("rule_name"),
                "entity_id",
                F.lit(as_of - timedelta(days=1)).alias("metric_date"),
                python_round("v", 4).alias("metric_value"),
                python_round("m", 4).alias("baseline_mean"),
                python_round("s", 4).alias("baseline_std"),
                python_round("z", 4).alias("deviation_sigma"),
                severity(F.col("z")).alias("severity"),
            )
        )
    return reduce(DataFrame.unionByName, found)
