"""Every runnable job by name, for the command line."""

from __future__ import annotations

from pulsemart.plans import alerts, analysis, arrivals, repair, replay, reports, revision, service, streams, summaries


def jobs_by_name() -> dict:
    modules = (reports, alerts, service, streams, replay, repair, analysis, arrivals, revision, summaries)
    found = {}
    for module in modules:
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[len("run_"):]] = getattr(module, attr)
    return dict(sorted(found.items()))
