"""Loads repeated on one lasting store."""

import uuid

from pitchlake.plans import builds
from pitchlake.plans.staging import quotes, stats
from pitchlake.session import checkpoint_root
from pitchlake.sources.store import TableStore
from tests.helpers import data_dir, rows_of_spark

TABLES = [*builds.CANONICAL][:4]


def test_another_load_of_the_same_input_changes_nothing(spark):
    root = data_dir("sf0.001")
    store = TableStore(spark, f"{checkpoint_root(spark)}/test-refresh-{uuid.uuid4().hex[:8]}")
    report = {(r.table_name, r.season): r for r in builds.canonical_store_refresh(spark, root, store).collect()}
    assert ("dim_player", None) in report
    assert all(r.rows_after >= r.rows_before for r in report.values())

    def held():
        names = [*TABLES, "quarantine_anchor", "quarantine_history", "unmatched_csv"]
        stored = {n: store.read(n, fmt="csv" if n == "unmatched_csv" else "parquet") for n in names}
        return {n: rows_of_spark(df, df.columns) for n, df in stored.items()}

    before = held()
    assert report["dim_player", None].rows_after == len(before["dim_player"])
    builds.refresh_store(store, quotes(spark, root), stats(spark, root))
    assert held() == before
    assert store.read("gates").count() == 4


def test_facts_without_a_build_equal_the_stored_ones(spark):
    root = data_dir("odd")
    stored = builds.history_build(spark, root)
    assert rows_of_spark(builds.season_facts(spark, root), stored.columns) == rows_of_spark(stored, stored.columns)
