"""Readers for the raw feeds and registry, and the store of output tables."""

from pulsemart.sources.raw import RawTables, read_jdbc, read_raw
from pulsemart.sources.store import MartStore

__all__ = ["MartStore", "RawTables", "read_jdbc", "read_raw"]
