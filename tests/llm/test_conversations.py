"""Repaired conversations against an exhaustive search. All turns are made up for the tests."""

import random
import re
from hashlib import sha256

import pytest

from pulsemart.llm import conversations

COLUMNS = "conv_id long, turn long, role string, text string, audit string"


def plain_repair(rows):
    """Faults, cost, edits and turns of one conversation, by trying every way through its rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    best = {"": (0, "", ())}  # by the roles said so far, shortened to what matters: the last one

    def offer(table, state, found):
        if state not in table or found[:2] < table[state][:2]:
            table[state] = found

    follows = {"": "su", "s": "u", "u": "a", "a": "u"}

    def with_inserts(table):
        for _ in range(3):
            for state, (cost, audit, said) in list(table.items()):
                for x in follows[state].replace("s", ""):
                    offer(table, x, (cost + 5, audit + "I", (*said, ({"u": "user", "a": "assistant"}[x], ""))))
        return table

    for (_, role, text), fault in zip(rows, faults, strict=True):
        after = {}
        for state, (cost, audit, said) in with_inserts(best).items():
            offer(after, state, (cost + 2, audit + "D", said))
            if fault in ("blank", "duplicate"):
                continue
            more = 5 * (fault == "truncated")
            if role[:1] and role[:1] in follows[state]:
                offer(after, role[:1], (cost + more, audit + "K", (*said, (role, text))))
            for x in follows[state].replace("s", ""):
                offer(after, x, (cost + more + 1, audit + "R", (*said, ({"u": "user", "a": "assistant"}[x], text))))
        best = after
    cost, audit, said = min(x for state, x in with_inserts(best).items() if state in ("", "a"))
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(x) for x in ("blank", "duplicate", "truncated")), illegal, cost, audit), said


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "And then", "", " \t", "Why?", None, "A long answer. ", "cut off,", "été…", "ok.\n\n"]
    out = []
    for conv_id in range(250):
        n = rng.randint(1, 9) if conv_id else 700
        for turn in range(n):
            if rng.random() < 0.9:
                text = rng.choice(texts)
                out.append((conv_id, turn if rng.random() < 0.97 else None, rng.choice(roles), text and f"{turn % 50} {text}" if rng.random() < 0.6 else text, "a column of the input"))
    return [*out, *out[5:15]]


def in_order(rows):
    from hashlib import md5

    groups = {}
    for conv_id, turn, role, text, _ in rows:
        groups.setdefault(conv_id, []).append((turn, role, text))
    place = lambda x: (x[0] is not None, x[0] or 0, x[1] or "", md5((x[2] or "").encode()).hexdigest())
    return {i: sorted(x, key=place) for i, x in groups.items()}


def test_repairs_match_an_exhaustive_search(spark, rows):
    frame = spark.createDataFrame(rows, COLUMNS).repartition(4)
    report = conversations.inspect(frame).checkpoint()
    turns = conversations.repaired(frame, report)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    said = {}
    for r in sorted(turns.collect()):
        said.setdefault(r.conv_id, []).append((r.role, r.text))
    hashes = {r.conv_id: r.sha256 for r in conversations.digests(turns).collect()}
    for conv_id, own in in_order(rows).items():
        want, expected = plain_repair(own)
        assert got[conv_id] == want, conv_id
        assert tuple(said.get(conv_id, ())) == expected
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in expected))
        if expected:
            assert hashes[conv_id] == sha256("\n".join(f"{a}:{b}" for a, b in expected).encode()).hexdigest()
    assert len(got) == len(in_order(rows))


def test_no_conversations(spark):
    frame = spark.createDataFrame([], COLUMNS)
    report = conversations.inspect(frame)
    assert report.count() == 0 and conversations.digests(conversations.repaired(frame, report)).count() == 0
