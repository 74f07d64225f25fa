"""Player identity: match keys, stable uids, id linking and alias overrides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions import names as N
from pitchlake.functions.cells import strip_space
from pitchlake.operators.components import connected_components


def normalize_names(df: DataFrame, col: str = "name") -> DataFrame:
    """Distinct non-NULL names with their match key and lower-cased form."""
    return (
        df.select(col)
        .where(F.col(col).isNotNull())
        .distinct()
        .select(
            F.col(col).alias("name"),
            N.name_key(F.col(col)).alias("name_key"),
            N.name_lower(F.col(col)).alias("name_lower"),
        )
    )


def assign_uids(df: DataFrame, name: str = "name", birth_date: str | None = None) -> DataFrame:
    """Adds ``player_uid`` derived from the name (and birth date when given)."""
    bd = F.col(birth_date) if birth_date else None
    return df.withColumn("player_uid", N.player_uid(F.col(name), bd))


def id_crosswalk(anchor: DataFrame) -> DataFrame:
    """source_id -> player_uid from staged price-list rows; the greatest (path, row_no) wins."""
    return (
        assign_uids(anchor.where(F.col("source_id").isNotNull() & (F.col("source_id") != 0)))
        .groupBy("source_id")
        .agg(F.max_by("player_uid", F.struct("path", "row_no")).alias("player_uid"))
    )


def resolve_by_id(history: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Adds player_uid by source id, minting one from the name on a miss (``is_new``)."""
    xw = crosswalk.select("source_id", F.col("player_uid").alias("_xw_uid"))
    return (
        history.join(xw, "source_id", "left")
        .withColumn("is_new", F.col("_xw_uid").isNull())
        .withColumn("player_uid", F.coalesce(F.col("_xw_uid"), N.player_uid(F.col("name"))))
        .drop("_xw_uid")
    )


def unmatched_records(resolved: DataFrame) -> DataFrame:
    return resolved.where(F.col("is_new"))


def flag_homonyms(anchor: DataFrame) -> DataFrame:
    """Names (by match key) shared by several source ids, and whether team separates them."""
    rows = (
        anchor.where(F.col("source_id").isNotNull() & (F.col("source_id") != 0))
        .select(N.name_key(F.col("name")).alias("name_key"), "source_id", strip_space(F.col("team")).alias("team"))
        .distinct()
    )
    per_id = rows.groupBy("name_key", "source_id").agg(F.count_distinct("team").alias("n_teams"))
    per_team = rows.groupBy("name_key", "team").agg(F.count_distinct("source_id").alias("n_ids"))
    ids = per_id.groupBy("name_key").agg(F.count("*").alias("ids"), F.max("n_teams").alias("max_teams"), F.min("n_teams").alias("min_teams"))
    teams = per_team.groupBy("name_key").agg(F.count("*").alias("teams"), F.max("n_ids").alias("max_ids"))
    return (
        ids.where(F.col("ids") > 1)
        .join(teams, "name_key")
        .select(
            "name_key",
            "ids",
            "teams",
            F.when((F.col("max_teams") == 1) & (F.col("min_teams") == 1) & (F.col("max_ids") == 1), F.lit("team"))
            .otherwise(F.lit("flagged"))
            .alias("status"),
        )
    )


def feed_players(fact: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """(source_id, player_uid) of everyone in the rating feed.

    Ids of the current price lists keep the uid they have there.  Any other gets one from the last
    name that the feed has for it, or NULL if it never has one."""
    name = strip_space(F.col("name"))
    last = F.max_by(F.when(name != "", F.col("name")), F.when(name != "", F.struct("season", "matchday")))
    known = fact.groupBy("source_id").agg(last.alias("name")).join(crosswalk, "source_id", "left")
    minted = F.when(F.col("name").isNotNull(), N.player_uid(F.col("name")))
    return known.select("source_id", F.coalesce("player_uid", minted).alias("player_uid"))


def winning_aliases(aliases: DataFrame) -> DataFrame:
    """Per (source, source_key): manual first, then latest recorded, then greatest uid."""
    return aliases.groupBy("source", "source_key").agg(
        F.max_by(
            F.struct("player_uid", "manual", "confidence"), F.struct("manual", "recorded_at", "player_uid", "confidence")
        ).alias("w")
    ).select(
        "source",
        "source_key",
        F.col("w.player_uid").alias("alias_uid"),
        F.col("w.confidence").alias("alias_confidence"),
        F.col("w.manual").alias("alias_manual"),
    )


def apply_alias_overrides(resolved: DataFrame, aliases: DataFrame, source: str = "stats") -> DataFrame:
    """Replaces resolved uids by recorded aliases; origin is manual, auto, minted or id."""
    wins = winning_aliases(aliases.where(F.col("source") == source)).drop("source")
    keyed = resolved.withColumn("source_key", F.col("source_id").cast("string"))
    return (
        keyed.join(wins, "source_key", "left")
        .withColumn(
            "origin",
            F.when(F.col("alias_uid").isNotNull(), F.when(F.col("alias_manual"), F.lit("manual")).otherwise(F.lit("auto")))
            .when(F.col("is_new"), F.lit("minted"))
            .otherwise(F.lit("id")),
        )
        .withColumn("player_uid", F.coalesce(F.col("alias_uid"), F.col("player_uid")))
        .drop("alias_uid", "alias_confidence", "alias_manual", "source_key")
    )


def identity_components(aliases: DataFrame) -> DataFrame:
    """Uids that shared alias keys tie together, each group named by its least uid.

    Keys and uids are the nodes of a graph and alias rows its links.  Uids sort before
    keys, so a component's least node is its least uid."""

    def node(is_key: bool, source: Column, name: Column) -> Column:
        return F.struct(F.lit(is_key).alias("is_key"), source.alias("source"), name.alias("name"))

    links = aliases.select(
        node(False, F.lit(""), F.lower(strip_space(F.col("player_uid")))).alias("uid"), node(True, F.col("source"), F.col("source_key")).alias("key")
    )
    found = connected_components(links, "uid", "key").select("node.*", F.col("component.name").alias("cluster"))
    groups = found.groupBy("cluster").agg(F.count_if(~F.col("is_key")).alias("size"), F.count_if("is_key").alias("keys"))
    return found.where("NOT is_key").join(groups, "cluster").select(F.col("name").alias("player_uid"), "cluster", "size", "keys")
