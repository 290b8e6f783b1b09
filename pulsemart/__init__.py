"""pulsemart: a Spark-native banking activity mart with baseline anomaly detection.

The library rolls raw banking feeds (business transactions, ecosystem service events,
app friction signals, funnel sessions and support tickets) up into daily and monthly
marts, keeps registry dimensions current, computes rolling per-entity baselines and
raises severity-graded alerts when an entity's day departs from its own history.

Everything is expressed with DataFrame operations so that Catalyst plans the work and
it scales out with the cluster: marts are grouped aggregates, baselines are window or
grouped statistics, alerts are joins plus column expressions, and stored tables are
Parquet datasets partitioned by period.
"""

from pulsemart.config import Settings

__all__ = ["Settings"]
