"""Fact tables under lasting player ids: matchdays as they are, season facts only once they are checked."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.scoring import STANDARD_WEIGHTS, season_score
from pitchlake.operators import identity as I
from pitchlake.operators import matchday as MD
from pitchlake.operators import merge as M
from pitchlake.operators import quality as Q
from pitchlake.operators import scoring as SC
from pitchlake.operators import staging as S
from pitchlake.plans import builds as B
from pitchlake.plans.staging import quotes, stats
from pitchlake.session import new_run_root, written_table
from pitchlake.sources.store import TableStore
from pitchlake.sources.tables import read_table

log = logging.getLogger(__name__)


def complete_facts(resolved: DataFrame, aliases: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Season facts of linked history rows, under the players that recorded aliases name, with the league's own score."""
    named = I.apply_alias_overrides(resolved.where(F.col("valid")), aliases)
    facts = S.project_season_fact(named, keep=("path", "row_no"))
    merged = B.conform(M.merge_partial(None, facts, B.HISTORY_ORDER), B.FACT_SEASON_AGG)
    return merged.withColumn("league_score", season_score(weights, tiered_assists=True))


def fact_checks(facts: DataFrame, metrics: DataFrame, min_coverage: float = 99.0, max_gap: float = 0.05) -> DataFrame:
    """(check, observed, passed): coverage of the load, agreement with the source's score, and apps that are missing.

    Agreement is the mean distance of the standard score from the source's, and fails without any fact to compare."""
    coverage = Q.gate_coverage(metrics, min_coverage).select(F.lit("coverage").alias("check"), F.col("coverage").alias("observed"), "passed")
    gap = F.avg(F.when(F.col("rated_apps") > 0, F.abs(season_score(STANDARD_WEIGHTS) - F.col("source_score"))))
    found = facts.agg(gap.alias("gap"), F.count_if(F.col("rated_apps").isNull()).cast("double").alias("missing"))
    score = F.struct(F.lit("score_gap").alias("check"), F.col("gap").alias("observed"), F.coalesce(F.col("gap") <= max_gap, F.lit(False)).alias("passed"))
    apps = F.struct(F.lit("missing_apps").alias("check"), F.col("missing").alias("observed"), (F.col("missing") == 0).alias("passed"))
    return coverage.unionByName(found.select(F.inline(F.array(score, apps))))


def season_facts_publish(
    spark: SparkSession, root: str, min_coverage: float = 99.0, max_gap: float = 0.05, rule_set: str = "league", store: TableStore | None = None
) -> DataFrame:
    """Completes the season facts and publishes them if all checks pass; else what was published before stays.

    Returns the facts either way, with ``published``.  The report of the checks is stored as ``fact_checks``."""
    store = store or TableStore(spark, new_run_root(spark, "season_facts_publish"))
    resolved = written_table(B.resolved_history(stats(spark, root), quotes(spark, root)), "resolved-history")
    weights = SC.rule_set(read_table(spark, root, "rule_sets"), rule_set)
    facts = written_table(complete_facts(resolved, read_table(spark, root, "alias_links"), weights), "season-facts")
    report = store.commit(fact_checks(facts, B.history_metrics(resolved), min_coverage, max_gap), "fact_checks")
    failed = [f"{r.check} {r.observed}" for r in report.where("NOT passed").collect()]  # three checks
    if failed:
        log.error("season facts not published: %s", ", ".join(failed))
    else:
        B.write_canonical(store, "fact_season_agg", facts)
    return facts.withColumn("published", F.lit(not failed))


def matchday_fact_build(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """Every player's rating and events per matchday, stored under the same player ids as the season facts.

    Rows of players without any name go to ``quarantine_matchday``, rows that lost to a namesake to
    ``matchday_namesakes``.  A rerun writes the same rows again."""
    store = store or TableStore(spark, new_run_root(spark, "matchday_fact_build"))
    fact = written_table(MD.matchday_fact(read_table(spark, root, "match_ratings")), "matchday-fact")
    players = I.feed_players(fact, I.id_crosswalk(S.stage_anchor(quotes(spark, root), latest_only=True)))
    rows = written_table(fact.join(players, "source_id"), "matchday-players")
    store.commit(rows.where("player_uid IS NULL"), "quarantine_matchday")
    merged = written_table(MD.player_matchdays(rows.where("player_uid IS NOT NULL")), "player-matchdays")
    met = merged.where("source_ids > 1").select("player_uid", "season", "matchday", "won_by")
    lost = rows.join(met, ["player_uid", "season", "matchday"]).where("source_id <> won_by")
    store.commit(lost.select("player_uid", "season", "matchday", "source_id", "name", "won_by"), "matchday_namesakes")
    columns = ["player_uid", "season", "matchday", *MD.MATCHDAY_VALUES, "source_ids"]
    return store.commit(merged.select(*columns), "fact_player_matchday", ["season"])
