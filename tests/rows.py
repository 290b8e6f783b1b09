"""Builders of small raw tables for the tests; every row they make is made up for a test."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

from pulsemart import schemas

UTC = timezone.utc


def at(d: date, hour: int = 12, minute: int = 0) -> datetime:
    return datetime(d.year, d.month, d.day, hour, minute, tzinfo=UTC)


def _frame(spark, schema, rows: list[dict], defaults: dict):
    full = []
    for r in rows:
        rec = {**defaults, **r}
        full.append(tuple(rec.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def transactions(spark, rows: list[dict]):
    n = iter(range(10**6))
    defaults = {
        "amount": Decimal("1.00"),
        "direction": "приток",
        "status": "успех",
        "counterparty_id": "cp",
        "is_cash_withdrawal": 0,
        "balance_after": Decimal("0.00"),
        "payment_purpose": "test",
    }
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("transaction_id", f"t{next(n)}")
        r.setdefault("loaded_at", r["operation_time"] + timedelta(minutes=1))
        out.append(r)
    return _frame(spark, schemas.BUSINESS_TRANSACTIONS, out, defaults)


def service_events(spark, rows: list[dict]):
    n = iter(range(10**6))
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("event_id", next(n))
        r.setdefault("loaded_at", r["event_time"] + timedelta(minutes=1))
        out.append(r)
    return _frame(spark, schemas.SERVICE_EVENTS, out, {"platform": "ios", "service_id": "s1"})


def ux_events(spark, rows: list[dict]):
    n = iter(range(10**6))
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("event_id", next(n))
        r.setdefault("loaded_at", r["event_time"] + timedelta(minutes=1))
        out.append(r)
    return _frame(spark, schemas.UX_EVENTS, out, {"screen": "main", "event_type": "idle"})


def sessions(spark, rows: list[dict]):
    n = iter(range(10**6))
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("session_id", f"s{next(n)}")
        r.setdefault("loaded_at", r["start_time"] + timedelta(minutes=1))
        out.append(r)
    return _frame(spark, schemas.FUNNEL_SESSIONS, out, {"is_completed": 0, "duration_sec": 60})


def tickets(spark, rows: list[dict]):
    n = iter(range(10**6))
    out = []
    for r in rows:
        r = dict(r)
        r.setdefault("ticket_id", next(n))
        out.append(r)
    return _frame(spark, schemas.SUPPORT_TICKETS, out, {"is_ux_related": 1, "subject": "help"})


def entity_days(spark, entity: str, values: dict[str, list[tuple[date, float]]], columns):
    """An entity-day table: for each entity, (date, value) pairs put into every column."""
    rows = []
    for ent, pairs in values.items():
        for d, v in pairs:
            rows.append((d, ent, *[v for _ in columns]))
    ddl = f"date date, {entity} string, " + ", ".join(f"{c} double" for c in columns)
    return spark.createDataFrame(rows, ddl)
