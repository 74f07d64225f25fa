"""Jobs that follow players and teams over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators import careers as CR
from pitchlake.operators import identity as I
from pitchlake.operators import matchday as MD
from pitchlake.operators import staging as S
from pitchlake.plans import builds as B
from pitchlake.plans.staging import CURRENT_SEASON, quotes, stats
from pitchlake.sources.tables import read_table


def player_season_history(spark: SparkSession, root: str, season: str = CURRENT_SEASON) -> DataFrame:
    """Every player's name and team by season, with renames and transfers."""
    resolved = B.resolved_history(stats(spark, root), quotes(spark, root)).where(F.col("valid"))
    history = I.apply_alias_overrides(resolved, read_table(spark, root, "alias_links"))
    listed = I.assign_uids(S.stage_anchor(quotes(spark, root), latest_only=True).where(F.col("valid")))
    return CR.player_season_history(history, listed, season)


def player_listing_periods(spark: SparkSession, root: str) -> DataFrame:
    """Periods in which the price lists show a player with one team and role."""
    return CR.player_listing_periods(S.stage_anchor(quotes(spark, root), latest_only=False))


def team_season_strength(spark: SparkSession, root: str) -> DataFrame:
    """Strength of every real team per season, from the rating feed."""
    return CR.team_season_strength(MD.matchday_fact(read_table(spark, root, "match_ratings")))
