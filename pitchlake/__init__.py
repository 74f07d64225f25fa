"""pitchlake: a Spark-native data layer for fantasy-football statistics.

Raw spreadsheet drops (already split into cells), a per-matchday rating feed and
league tables (rosters, line-ups, fixtures) are staged, validated, linked to one
player identity, merged into a canonical star schema, scored under configurable
rules and checked by quality gates.  Every operator is a function from
DataFrames to DataFrames; end-to-end jobs live in :mod:`pitchlake.plans` and
streaming ingestion in :mod:`pitchlake.streaming`.
"""

__all__ = ["session"]
