"""Scoring season facts under configurable rule sets.

A rule set is a row of weights.  Facts meet the rule-set table, so every fact row
is scored under every rule set, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pitchlake.functions.scoring import STANDARD_WEIGHTS, WEIGHTS, season_score

def rule_set(rule_sets: DataFrame, name: str) -> dict[str, float]:
    """The weights of one rule set."""
    row = rule_sets.where(F.col("rule_set") == name).select(*WEIGHTS).first()
    if row is None:
        raise KeyError(f"unknown rule set {name!r}")
    return {w: float(row[w]) for w in WEIGHTS}


def all_rule_sets(rule_sets: DataFrame) -> dict[str, dict[str, float]]:
    """The weights of every rule set, by name: a table that people write, one row per set."""
    return {row.rule_set: {w: float(row[w]) for w in WEIGHTS} for row in rule_sets.orderBy("rule_set").collect()}


def score_with_rules(facts: DataFrame, rule_sets: DataFrame, keys=("player_uid", "season")) -> DataFrame:
    """One row per fact and rule set: ``(keys..., rule_set, score)``.

    Every rule set applies to every fact, so the join has no key; its output is the result."""
    rules = rule_sets.select("rule_set", *(F.col(w).alias(f"_{w}") for w in WEIGHTS))
    return facts.join(rules).select(*keys, "rule_set", season_score({w: F.col(f"_{w}") for w in WEIGHTS}).alias("score"))


def score_standard(facts: DataFrame) -> DataFrame:
    """The standard score next to the source's own score."""
    return facts.select("player_uid", "season", season_score(STANDARD_WEIGHTS).alias("score"), "source_score")


def score_tiered_assists(facts: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The league score: assists weighted by tier when any tier is known."""
    return facts.select("player_uid", "season", season_score(weights, tiered_assists=True).alias("league_score"))


def reconcile_scores(facts: DataFrame, tolerance: float = 0.1, gate: float = 0.05) -> DataFrame:
    """Gap between the standard and the source score per season and overall."""
    gaps = (
        facts.where(F.col("rated_apps") > 0)
        .select("season", season_score(STANDARD_WEIGHTS).alias("score"), "source_score")
        .withColumn("gap", F.abs(F.col("score") - F.col("source_score")))
    )
    out = gaps.rollup("season").agg(
        F.count("*").alias("n"),
        F.avg("gap").alias("mean_gap"),
        F.max("gap").alias("max_gap"),
        (F.count_if(F.col("gap") < tolerance) / F.count("*")).alias("share_close"),
        F.count_if(F.col("gap") >= tolerance).alias("outliers"),
        F.grouping("season").alias("_total"),
    )
    return out.where(F.col("n") > 0).select(
        "season", "n", "mean_gap", "max_gap", "share_close", "outliers", (F.col("mean_gap") <= gate).alias("passed")
    )


def top_players(scores: DataFrame, k: int = 10) -> DataFrame:
    """Ranks 1..k per (rule_set, season) by score descending, then player_uid.

    The rank filter lets Spark keep a partial top k per group in every task
    before the shuffle, so no task ever sorts a whole season of players."""
    w = Window.partitionBy("rule_set", "season").orderBy(F.desc("score"), "player_uid")
    return (
        scores.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("rule_set", "season", "rank", "player_uid", "score")
    )
