"""Runnable jobs over a raw landing zone and a store of output tables.

The `run_*` functions take a SparkSession and the folder holding the raw tables and
return a DataFrame, so each job can be launched on its own. Jobs that keep state write
their tables to a fresh folder below the cluster's shared checkpoint folder.
"""
