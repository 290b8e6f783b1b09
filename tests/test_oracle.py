"""Every query agrees with its DuckDB formulation over the same tables."""

import pytest

from pulsemart.plans.analysis_sql import ANALYSIS_SQL
from pulsemart.plans.duckdb_sql import ORACLE_SQL
from tests.oracle import compare, data_dir, duckdb_rows
from tests.registry import QUERIES

FAST_SCALES = ["sf0.01", "odd"]
SLOW = {"refresh_late_rows", "mart_cycle", "service_startup", "alert_append_once"}


def _check(spark, name, scale):
    run, keys = QUERIES[name]
    source = data_dir(scale)
    got = run(spark, source)
    want = duckdb_rows(source, (ORACLE_SQL | ANALYSIS_SQL)[name])
    problems = compare(got, want, keys)
    assert not problems, "\n".join(problems[:20])


@pytest.mark.parametrize("scale", FAST_SCALES)
@pytest.mark.parametrize("name", sorted(n for n in QUERIES if n not in SLOW))
def test_matches_duckdb(spark, name, scale):
    _check(spark, name, scale)


@pytest.mark.parametrize("name", sorted(SLOW))
def test_stateful_matches_duckdb(spark, name):
    _check(spark, name, "sf0.01")


def test_alert_figures_at_larger_scale(spark):
    for name in ("detect_all", "daily_friction_stats"):
        _check(spark, name, "sf0.1")
