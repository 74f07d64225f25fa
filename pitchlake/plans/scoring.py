"""Scoring jobs over the season fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators import scoring as SC
from pitchlake.plans import builds as B
from pitchlake.sources.tables import read_table


def score_with_rules(spark: SparkSession, root: str) -> DataFrame:
    """Every season fact scored under every rule set."""
    rules = read_table(spark, root, "rule_sets")
    return SC.score_with_rules(B.season_facts(spark, root), rules)


def score_standard(spark: SparkSession, root: str) -> DataFrame:
    """Season facts scored with the fixed standard weights, beside the source score."""
    return SC.score_standard(B.season_facts(spark, root))


def score_tiered_assists(spark: SparkSession, root: str, rule_set: str = "league") -> DataFrame:
    """The league score of each season fact, with tiered assists when known."""
    weights = SC.rule_set(read_table(spark, root, "rule_sets"), rule_set)
    return SC.score_tiered_assists(B.season_facts(spark, root), weights)


def reconcile_scores(spark: SparkSession, root: str) -> DataFrame:
    """Gap between the standard and the source score per season, gated on the mean."""
    return SC.reconcile_scores(B.season_facts(spark, root))


def top_players_by_rule_set(spark: SparkSession, root: str, k: int = 10, min_apps: int = 10) -> DataFrame:
    """Top k players per season and rule set."""
    rules = read_table(spark, root, "rule_sets")
    facts = B.season_facts(spark, root).where(F.col("rated_apps") >= min_apps)
    return SC.top_players(SC.score_with_rules(facts, rules), k)
