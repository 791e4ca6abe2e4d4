"""Spark jobs for a daily video-game market data flow.

Landed JSON responses (a daily most-played chart, per-game statistics and
store listings) are parsed and validated into typed rows, upserted into
current-state tables, cleaned, staged and turned into rankings, tag and
genre statistics, platform counts and a catalogue overview.

Everything is expressed with DataFrame operations so Catalyst can push
filters and projections into the Parquet scans and pick join strategies;
storage is plain Parquet folders.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
