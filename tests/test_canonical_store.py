"""Stored canonical tables: questions on them, releases, and what the builds keep beside them."""

import logging
import uuid

import pytest
from pyspark.sql import functions as F

from pitchlake.plans import builds, publishing, staging
from pitchlake.plans import staging_sql as SS
from pitchlake.session import checkpoint_root
from pitchlake.sources.store import TableStore
from tests.helpers import assert_same, data_dir, duck, rows_of_spark


def _store(spark):
    return TableStore(spark, f"{checkpoint_root(spark)}/test-{uuid.uuid4().hex[:8]}")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_question_on_stored_tables(spark, folder):
    root = data_dir(folder)
    assert_same(builds.query_canonical(spark, root), duck(root), SS.QUERY_CANONICAL_SQL)


def test_questions_read_only_their_seasons_and_take_values_as_data(spark):
    store = _store(spark)
    builds.refresh_store(store, *(read(spark, data_dir("sf0.001")) for read in (staging.quotes, staging.stats)))
    one = builds.ask_store(store, "SELECT * FROM fact_season_agg WHERE season = :season", season="2023-24")
    files = {r.f.rpartition("/")[0].rpartition("/")[2] for r in one.select(F.input_file_name().alias("f")).distinct().collect()}
    assert files == {"season=2023-24"} and one.count() > 0
    assert "PartitionFilters: [isnotnull(season" in one._jdf.queryExecution().toString()
    assert builds.ask_store(store, "SELECT * FROM dim_player WHERE name = :name", name="x' OR '1' = '1").count() == 0
    assert builds.ask_store(store, "SELECT :text AS text", text="it's \"so\"; DROP").first().text == "it's \"so\"; DROP"
    assert builds.ask_store(store, "SELECT count(*) AS n FROM xref_alias").first().n == 0  # never stored, so empty


def test_a_release_becomes_visible_as_a_whole_or_not_at_all(spark):
    store, old, new = _store(spark), spark.range(3), spark.range(5)
    for name in ("a", "b", "c"):
        store.commit(old, name)
    broken = new.select(F.when(F.col("id") > 3, F.raise_error(F.lit("disk full"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(Exception, match="disk full"):
        store.release({"a": (new, []), "b": (broken, []), "c": (new, [])})
    assert [store.read(n).count() for n in "abc"] == [3, 3, 3]
    store.release({"a": (new, []), "b": (new, []), "c": (new.withColumn("part", F.col("id") % 2), ["part"])})
    assert [store.read(n).count() for n in "abc"] == [5, 5, 5]
    store.commit(old, "a")
    assert [store.read(n).count() for n in "abc"] == [3, 5, 5]


def test_rejected_history_rows_are_quarantined(spark, monkeypatch):
    folder = _store(spark).root
    monkeypatch.setattr(staging, "new_run_root", lambda spark, job: folder)
    rejected = staging.validate_history(spark, data_dir("odd")).where("NOT valid")
    kept = TableStore(spark, folder).read("quarantine_history")
    assert rows_of_spark(kept, ["path", "row_no", "errors"]) == rows_of_spark(rejected, ["path", "row_no", "errors"]) != []


def test_history_load_reports_its_coverage(spark, caplog):
    store, root = _store(spark), data_dir("odd")
    rejected = staging.validate_history(spark, root).where("NOT valid").select("path", "row_no")
    rows = staging.stats(spark, root)
    mostly_bad = rows.where("row_no < 5").unionByName(rows.where("row_no >= 5").join(rejected, ["path", "row_no"], "left_semi"))
    with caplog.at_level(logging.WARNING):
        load = builds.build_history(mostly_bad, staging.staged_anchor(spark, root), store)
    report = store.read("coverage_history").first()
    assert report == load.coverage.first() and not report.passed
    assert any("covers too few rows" in r.message for r in caplog.records)


def test_failed_gates_are_stored_and_logged(spark, caplog):
    store, root = _store(spark), data_dir("sf0.001")
    builds.build_anchor(staging.quotes(spark, root), store)
    with caplog.at_level(logging.ERROR):
        report = builds.report_gates(store, "2025-26", lo=10**6, hi=10**7)
    assert builds.verify_failed(report) and store.read("gates").count() == 4
    assert any("row_count" in r.getMessage() for r in caplog.records)
    caplog.clear()
    builds.report_gates(store, "2025-26", lo=1, hi=10**7)
    assert not caplog.records


def test_facts_that_fail_a_check_leave_published_ones_alone(spark, caplog):
    store, root = _store(spark), data_dir("odd")
    facts = publishing.season_facts_publish(spark, root, min_coverage=50.0, max_gap=1000.0, store=store)
    published = store.latest_path("fact_season_agg")
    assert published and facts.where("published").count() == store.read("fact_season_agg").count() == facts.count() > 0
    for limits, name in (({"min_coverage": 100.1}, "coverage"), ({"max_gap": -1.0}, "score_gap")):
        refused = publishing.season_facts_publish(spark, root, store=store, **{"min_coverage": 50.0, "max_gap": 1000.0, **limits})
        assert refused.where("published").count() == 0 < refused.count() and store.latest_path("fact_season_agg") == published
        assert {r.check for r in store.read("fact_checks").where("NOT passed").collect()} == {name}
        assert name in caplog.records[-1].getMessage()


def test_matchday_facts_account_for_every_feed_row(spark, tmp_path):
    """Made-up players: two namesakes, one without a name, one whose name came late."""
    root, store = data_dir("sf0.001"), _store(spark)
    feed = spark.read.parquet(f"{root}/match_ratings.parquet")
    base = feed.where("matchday = 1").limit(1).drop("source_id", "name", "matchday")
    made = spark.createDataFrame([(9001, 1, "Ada Neri"), (9002, 1, "NERI Ada"), (9003, 1, " "), (9004, 1, None), (9004, 2, "Bo Luna")], "source_id long, matchday int, name string")
    feed.unionByName(base.crossJoin(made).select(*feed.columns)).write.parquet(f"{tmp_path}/match_ratings.parquet")
    spark.read.parquet(f"{root}/quote_rows.parquet").write.parquet(f"{tmp_path}/quote_rows.parquet")
    first = publishing.matchday_fact_build(spark, str(tmp_path), store)
    quarantined = store.read("quarantine_matchday")
    assert {r.source_id for r in quarantined.collect()} == {9003}
    assert (9001, 9002) in {(r.source_id, r.won_by) for r in store.read("matchday_namesakes").collect()}
    rows = spark.read.parquet(f"{tmp_path}/match_ratings.parquet").select("source_id", "season", "matchday").distinct().count()
    assert first.agg(F.sum("source_ids")).first()[0] == rows - quarantined.count()
    again = publishing.matchday_fact_build(spark, str(tmp_path), store)
    assert rows_of_spark(again, again.columns) == rows_of_spark(first, again.columns)


def test_stored_aliases_keep_their_confidence(spark):
    made = [("stats", "7", "a" * 16, 91.5, False), ("stats", "8", "b" * 16, None, None)]
    rows = spark.createDataFrame(made, "source string, source_key string, player_uid string, confidence double, manual boolean")
    store = _store(spark)
    builds.write_canonical(store, "xref_alias", rows)
    assert rows_of_spark(builds.read_canonical(store, "xref_alias"), ["source_key", "confidence", "manual"]) == [("7", 91.5, False), ("8", None, False)]
