"""Command line: run one job over a landing zone and write or show its result.

    python -m pulsemart list
    python -m pulsemart detect_all --source /landing/banking --show 20
    python -m pulsemart daily_turnover --source /landing/banking --out /reports/daily_turnover
    python -m pulsemart detect_own_rules --source /landing/banking --rules rules.json --show 20
    python -m pulsemart cycle --source /landing/banking --store /marts/banking --as-of 2025-03-20
    python -m pulsemart versions --store /marts/banking --table daily_turnover
    python -m pulsemart restore --store /marts/banking --table daily_turnover --version 41

The cycle keeps its tables in the store: run it again from any scheduler, and it appends each
alert once. Every write makes a version of its table; restore makes an earlier one current again.
"""

from __future__ import annotations

import argparse
import json
import sys
from dataclasses import replace
from datetime import date, datetime, timezone
from pathlib import Path

from pulsemart.config import DEFAULT_SETTINGS, as_utc
from pulsemart.plans import jobs
from pulsemart.plans.catalog import jobs_by_name
from pulsemart.session import build_session
from pulsemart.sources import MartStore


def run_cycle(args: argparse.Namespace) -> int:
    """Create missing tables, run one cycle on the store, and print new alerts by severity."""
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    detected_at = as_utc(args.detected_at or datetime.now(timezone.utc))
    as_of = args.as_of or detected_at.date()
    settings = replace(DEFAULT_SETTINGS, sigma=args.sigma, baseline_days=args.baseline_days)
    report = jobs.scheduled_cycle(spark, args.source, args.store, as_of, detected_at, settings)
    report.by_severity.show()
    for stage, error in report.failures.items():
        print(f"{stage} failed: {error}", file=sys.stderr)
    return int(bool(report.failures))


def run_versions(args: argparse.Namespace) -> int:
    """Print the versions of a stored table, after making one of them current if asked to."""
    store = MartStore(build_session(args.master, checkpoint_dir=args.checkpoint_dir), args.store)
    if args.job == "restore":
        store.restore(args.table, args.version)
    for number in store.versions(args.table):
        print(number, store.version(args.table, number).note or "")
    return 0


def main(argv: list[str] | None = None) -> int:
    named = jobs_by_name()
    parser = argparse.ArgumentParser(prog="pulsemart")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("--source", help="folder holding the raw <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None, help="used when the cluster names none")
    parser.add_argument("--store", help="cycle: the folder of its lasting tables")
    parser.add_argument("--table", help="versions, restore: the stored table")
    parser.add_argument("--version", type=int, help="restore: the version to make current")
    parser.add_argument("--as-of", type=date.fromisoformat, help="the day of the run; for a cycle today in UTC by default")
    parser.add_argument("--rules", type=Path, help="detect_own_rules: a JSON file of rules and settings")
    parser.add_argument("--detected-at", type=datetime.fromisoformat, help="cycle: the time that alerts carry; default now")
    parser.add_argument("--sigma", type=float, default=DEFAULT_SETTINGS.sigma, help="cycle: alert threshold")
    parser.add_argument("--baseline-days", type=int, default=DEFAULT_SETTINGS.baseline_days, help="cycle: days of history")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name, fn in named.items():
            summary = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:30s} {summary}")
        return 0
    if args.job == "cycle" and args.source and args.store:
        return run_cycle(args)
    if args.job in ("versions", "restore") and args.store and args.table and (args.version or args.job == "versions"):
        return run_versions(args)
    if args.job not in named or not args.source:
        parser.error(f"unknown job {args.job!r} or missing --source (cycle: or --store); try 'list'")
    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    given = {"config": json.loads(args.rules.read_text())} if args.rules else {}
    if args.as_of:
        given["as_of"] = args.as_of
    result = named[args.job](spark, args.source, **given)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
