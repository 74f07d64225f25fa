"""League jobs: counted line-ups, substitutions, modifiers, results and standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from pitchlake.operators import league as L
from pitchlake.operators import matchday as MD
from pitchlake.operators import scoring as SC
from pitchlake.functions.scoring import matchday_points
from pitchlake.sources.tables import read_table


def _lineups(spark: SparkSession, root: str) -> DataFrame:
    return L.effective_lineups(read_table(spark, root, "lineups"))


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return MD.matchday_fact(read_table(spark, root, "match_ratings"))


def _fielded(spark: SparkSession, root: str) -> DataFrame:
    """One row per line-up with what counts of its players after substitutions."""
    return L.fielded_lineups(read_table(spark, root, "lineups"), _fact(spark, root))


def effective_lineups(spark: SparkSession, root: str) -> DataFrame:
    """Each manager's counted line-up: the latest submission."""
    return _lineups(spark, root)


def apply_substitutions(spark: SparkSession, root: str) -> DataFrame:
    """Final eleven of every counted line-up."""
    return L.fielded_players(read_table(spark, root, "lineups"), _fact(spark, root))


def defence_modifier(spark: SparkSession, root: str) -> DataFrame:
    """Defence bonus per line-up."""
    return L.defence_modifier(_fielded(spark, root))


def captain_modifier(spark: SparkSession, root: str) -> DataFrame:
    """Captain bonus per line-up."""
    return L.captain_modifier(_lineups(spark, root), _fact(spark, root))


def fair_play_bonus(spark: SparkSession, root: str) -> DataFrame:
    """Fair-play bonus per line-up."""
    return L.fair_play_bonus(_fielded(spark, root))


def midfield_modifier(spark: SparkSession, root: str) -> DataFrame:
    """Midfield duel per fixture."""
    return L.midfield_modifier(_fielded(spark, root), read_table(spark, root, "fixtures"))


def home_bonus(spark: SparkSession, root: str) -> DataFrame:
    """Home bonus per fixture side."""
    return L.home_bonus(read_table(spark, root, "fixtures"))


def matchday_results(spark: SparkSession, root: str, rule_set: str = "league") -> DataFrame:
    """Every fixture side scored: players' points, modifiers, home bonus, total and goals."""
    weights = SC.rule_set(read_table(spark, root, "rule_sets"), rule_set)
    points = F.when(F.col("status") == "rated", matchday_points(weights))
    scores = L.lineup_scores(read_table(spark, root, "lineups"), _fact(spark, root), points)
    return L.fixture_results(scores, read_table(spark, root, "fixtures"))


def league_matchday_results(spark: SparkSession, root: str) -> DataFrame:
    """Scores, modifiers, goals and result of every fixture side."""
    return matchday_results(spark, root)


def points_to_goals(spark: SparkSession, root: str) -> DataFrame:
    """Goals of every fixture side from its total points."""
    r = matchday_results(spark, root)
    return r.select(*L.LINEUP, "opponent", "total", "goals")


def league_standings(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative league table per league and season after each matchday."""
    r = matchday_results(spark, root)
    w = Window.partitionBy("league", "season", "manager").orderBy("matchday").rowsBetween(Window.unboundedPreceding, 0)
    cum = r.select(
        "league", "season", "matchday", "manager",
        F.count("*").over(w).alias("played"),
        F.sum(F.when(F.col("result") == "W", 1).otherwise(0)).over(w).alias("wins"),
        F.sum(F.when(F.col("result") == "D", 1).otherwise(0)).over(w).alias("draws"),
        F.sum(F.when(F.col("result") == "L", 1).otherwise(0)).over(w).alias("losses"),
        F.sum("goals").over(w).alias("goals_for"),
        F.sum("goals_against").over(w).alias("goals_against"),
        F.sum("points").over(w).alias("points"),
        F.sum("total").over(w).alias("total_points"),
    )
    day = ["league", "season", "matchday"]
    order = [F.desc("points"), F.desc(F.col("goals_for") - F.col("goals_against")), F.desc("goals_for"), F.desc("total_points"), "manager"]
    return L.placed(cum, day, order).withColumn("position", F.col("position").cast("int"))


def rule_change_standings(spark: SparkSession, root: str, current: str = "league") -> DataFrame:
    """How the final tables would change under every other rule set."""
    rules = SC.all_rule_sets(read_table(spark, root, "rule_sets"))
    points = {name: F.when(F.col("status") == "rated", matchday_points(weights)) for name, weights in rules.items()}
    scores = L.lineup_scores(read_table(spark, root, "lineups"), _fact(spark, root), points)
    names = F.array(*map(F.lit, rules)).cast("array<string>")
    fixtures = read_table(spark, root, "fixtures").withColumn("rule_set", F.explode(names))
    return L.rule_change_standings(L.fixture_results(scores, fixtures, by=("rule_set",)), current)


def audit_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Every squad checked against the roster rules."""
    return L.audit_rosters(read_table(spark, root, "rosters"))


def audit_lineups(spark: SparkSession, root: str) -> DataFrame:
    """Every counted line-up checked for shape, captain and squad membership."""
    return L.audit_lineups(read_table(spark, root, "lineups"), read_table(spark, root, "rosters"))


def bench_usage(spark: SparkSession, root: str) -> DataFrame:
    """Substitutions made and cap hits per manager and season."""
    return L.bench_usage(_fielded(spark, root))


def captain_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Top three captain picks per league matchday."""
    return L.captain_popularity(_lineups(spark, root))


def player_ownership(spark: SparkSession, root: str) -> DataFrame:
    """How many managers own each player, per league and season."""
    return L.player_ownership(read_table(spark, root, "rosters"))


def distinct_players_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct players fielded per league and season."""
    return L.distinct_players(read_table(spark, root, "lineups"))
