"""Jobs over the per-matchday rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators import matchday as MD
from pitchlake.operators import scoring as SC
from pitchlake.plans.staging import staged_history
from pitchlake.session import written_table
from pitchlake.sources.tables import read_table


def feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "match_ratings")


def fact(spark: SparkSession, root: str) -> DataFrame:
    """The de-duplicated matchday fact (every feed column plus status)."""
    return MD.matchday_fact(feed(spark, root))


def matchday_fact(spark: SparkSession, root: str) -> DataFrame:
    """The matchday fact in its published layout."""
    return fact(spark, root).select(*MD.FACT_COLUMNS)


def matchday_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Player seasons rolled up from matchday rows."""
    return MD.matchday_rollup(fact(spark, root))


def absence_spells(spark: SparkSession, root: str) -> DataFrame:
    """When each player was out, for how long, and who still is."""
    return MD.absence_spells(written_table(fact(spark, root).select(*MD.FACT_KEY, "status"), "played"))


def feed_history_audit(spark: SparkSession, root: str) -> DataFrame:
    """Season totals of the history workbooks compared with those of the rating feed."""
    return MD.history_audit(staged_history(spark, root).where("valid"), matchday_rollup(spark, root))


def rating_distribution(spark: SparkSession, root: str, min_obs: int = 10) -> DataFrame:
    """Rating count, mean, deviation and histogram per keeper, defender and midfielder season."""
    return MD.rating_distribution(fact(spark, root), min_obs)


def rating_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate rating quartiles and 90th percentile per role and season."""
    return MD.rating_quantiles(fact(spark, root))


def team_matchday_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per real team and matchday: rated players, mean rating, goals, assists, cards."""
    return MD.team_matchday_summary(fact(spark, root))


def player_matchday_scores(spark: SparkSession, root: str, rule_set: str = "league") -> DataFrame:
    """Points of every player matchday under one rule set."""
    weights = SC.rule_set(read_table(spark, root, "rule_sets"), rule_set)
    return MD.player_matchday_scores(fact(spark, root), weights).drop("rating")


def player_form_rolling(spark: SparkSession, root: str, rule_set: str = "league") -> DataFrame:
    """Form over each player's last five rated matchdays."""
    weights = SC.rule_set(read_table(spark, root, "rule_sets"), rule_set)
    return MD.player_form_rolling(MD.player_matchday_scores(fact(spark, root), weights))


def rating_correction_audit(spark: SparkSession, root: str) -> DataFrame:
    """Repeats, corrections and delivery span per season and matchday."""
    return MD.rating_correction_audit(feed(spark, root))


def column_availability(spark: SparkSession, root: str) -> DataFrame:
    """Which feed columns carry data, and whether score differs from rating."""
    return MD.column_availability(feed(spark, root))


def gate_unique_feed(spark: SparkSession, root: str) -> DataFrame:
    from pitchlake.operators.quality import gate_unique

    return gate_unique(feed(spark, root), list(MD.FACT_KEY), "match_ratings")


def infer_score_weights(spark: SparkSession, root: str) -> DataFrame:
    """The source's scoring weights recovered by least squares."""
    return MD.infer_score_weights(fact(spark, root))
