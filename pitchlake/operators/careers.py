"""Players and teams followed over time: seasons, renames, transfers and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pitchlake.functions.cells import strip_space
from pitchlake.functions.names import name_key


def player_season_history(history: DataFrame, listed: DataFrame, season: str) -> DataFrame:
    """Name and team of every player in every season, beside those of the season before.

    ``history`` has season rows, ``listed`` the price list of ``season``; both carry
    ``player_uid, name, team, path, row_no``.  A season's last row counts, and a
    price-list row beats history rows."""
    columns = ["player_uid", "season", "name", "team", "path", "row_no"]
    rows = history.select(*columns, F.lit(0).alias("listed")).unionByName(
        listed.withColumn("season", F.lit(season)).select(*columns, F.lit(1).alias("listed"))
    )
    last = F.max_by(F.struct(strip_space(F.col("name")).alias("name"), strip_space(F.col("team")).alias("team")), F.struct("listed", "path", "row_no"))
    seasons = rows.groupBy("player_uid", "season").agg(last.alias("now"))
    before = F.lag(F.struct("season", "now")).over(Window.partitionBy("player_uid").orderBy("season"))
    seen = seasons.withColumn("before", before).select(
        "player_uid", "season", "now.name", "now.team",
        F.col("before.season").alias("previous_season"), F.col("before.now.name").alias("previous_name"), F.col("before.now.team").alias("previous_team"),
    )
    known = F.col("previous_season").isNotNull()
    return seen.select(
        "*",
        F.when(known, ~name_key(F.col("name")).eqNullSafe(name_key(F.col("previous_name")))).alias("renamed"),
        F.when(known, ~F.lower("team").eqNullSafe(F.lower("previous_team"))).alias("transferred"),
    )


def player_listing_periods(staged: DataFrame) -> DataFrame:
    """From when to when each player was listed with the same team and role.

    ``staged`` has the staged rows of every drop.  A drop that leaves the player out does
    not end a period; a return to an earlier team starts a new one."""
    valid = staged.where("valid")
    newest = valid.groupBy("competition").agg(F.max("snapshot").alias("newest"))
    listings = valid.where("source_id != 0").groupBy("competition", "source_id", "snapshot").agg(F.max_by(F.struct("team", "role"), "row_no").alias("as"))
    listings = listings.select("competition", "source_id", "snapshot", "as.*")
    by_time = Window.partitionBy("competition", "source_id").orderBy("snapshot")
    state = F.struct(F.lower("team"), "role")
    moved = F.when(state == F.lag(state).over(by_time), 0).otherwise(1)
    periods = listings.withColumn("moved", moved).withColumn("period", F.sum("moved").over(by_time)).groupBy("competition", "source_id", "period").agg(
        F.min("snapshot").alias("valid_from"), F.max("snapshot").alias("valid_to"),
        F.min_by("team", "snapshot").alias("team"), F.first("role").alias("role"), F.count("*").alias("listings"),
    )
    return periods.join(newest, "competition").select(
        "competition", "source_id", "valid_from", "valid_to", "team", "role", "listings", (F.col("valid_to") == F.col("newest")).alias("is_current")
    )


def team_season_strength(fact: DataFrame) -> DataFrame:
    """Mean rating, goals for and against and clean sheets of every real team and season.

    Goals against and clean sheets come from keeper rows; without any both are NULL."""
    keeper, rated = F.upper(strip_space(F.col("role"))) == "P", F.col("rating").isNotNull()
    days = fact.groupBy(F.upper(strip_space(F.col("team"))).alias("team"), "season", "matchday").agg(
        F.count_if(rated).alias("rated"), F.sum("rating").alias("ratings"), F.sum("goals").alias("goals"),
        F.count_if(keeper).alias("keepers"), F.coalesce(F.sum(F.when(keeper, F.col("goals_conceded"))), F.lit(0)).alias("conceded"),
        F.count_if(keeper & F.col("clean_sheet")).alias("clean"),
    )
    kept = F.sum("keepers") > 0
    return days.where("team != ''").groupBy("team", "season").agg(
        F.count_if(F.col("rated") > 0).alias("matchdays"),
        (F.sum("ratings") / F.nullif(F.sum("rated"), F.lit(0))).alias("mean_rating"),
        F.coalesce(F.sum("goals"), F.lit(0)).alias("goals_for"),
        F.when(kept, F.sum("conceded")).alias("goals_against"),
        F.when(kept, F.count_if((F.col("clean") > 0) & (F.col("conceded") == 0))).alias("clean_sheets"),
    )
