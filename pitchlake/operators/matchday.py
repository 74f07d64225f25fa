"""The per-matchday rating feed: de-duplication and what is computed from it.

Deliveries can repeat exactly, be corrected later (same key, later
``published_at``) or arrive late.  The matchday fact keeps, per
``(source_id, season, matchday)``, the delivery published last.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pitchlake.functions.cells import strip_space
from pitchlake.functions.scoring import matchday_points

FACT_KEY = ("source_id", "season", "matchday")
FEED_VALUES = (
    "name",
    "team",
    "role",
    "rating",
    "is_unrated",
    "score",
    "goals",
    "assists",
    "pens_scored",
    "pens_missed",
    "pens_saved",
    "own_goals",
    "booked",
    "sent_off",
    "goals_conceded",
    "clean_sheet",
    "published_at",
)
FACT_COLUMNS = (
    "source_id",
    "season",
    "matchday",
    "name",
    "team",
    "role",
    "rating",
    "score",
    "status",
    "goals",
    "assists",
    "booked",
    "sent_off",
    "goals_conceded",
    "clean_sheet",
    "published_at",
)


def with_status(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "status",
        F.when(F.col("rating").isNotNull(), F.lit("rated")).when(F.col("is_unrated"), F.lit("unrated")).otherwise(F.lit("absent")),
    )


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """One row per key: the delivery with the greatest ``published_at`` (partial aggregation).

    Deliveries tied on time are told apart by their values (NULL lowest), so
    the pick is the same on every run and in every order of arrival."""
    values = [c for c in FEED_VALUES if c != "published_at"]
    latest = feed.groupBy(*FACT_KEY).agg(F.max(F.struct("published_at", *values)).alias("d"))
    return latest.select(*FACT_KEY, *[F.col(f"d.{c}").alias(c) for c in FEED_VALUES])


def matchday_fact(feed: DataFrame) -> DataFrame:
    """De-duplicated feed with ``status`` (rated, unrated, absent); keeps every feed column."""
    return with_status(latest_deliveries(feed))


def matchday_rollup(fact: DataFrame) -> DataFrame:
    """Player seasons from matchday rows; only rated rows enter the means."""
    rated = F.col("status") == "rated"

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)

    return fact.groupBy("source_id", "season").agg(
        F.count_if(rated).alias("rated"),
        F.count_if(F.col("status") == "unrated").alias("unrated"),
        F.count_if(F.col("status") == "absent").alias("absent"),
        F.avg(F.when(rated, F.col("rating"))).alias("mean_rating"),
        F.avg(F.when(rated, F.col("score"))).alias("mean_score"),
        total("goals"),
        total("assists"),
        total("own_goals"),
        total("pens_scored"),
        total("pens_missed"),
        total("pens_saved"),
        total("goals_conceded"),
        F.count_if(F.col("booked")).alias("yellow_cards"),
        F.count_if(F.col("sent_off")).alias("red_cards"),
        F.count_if(F.col("clean_sheet")).alias("clean_sheets"),
    )


MATCHDAY_VALUES = ("team", "role", "rating", "is_unrated", "score", "goals", "assists", "booked", "sent_off", "goals_conceded", "clean_sheet")


def player_matchdays(rows: DataFrame) -> DataFrame:
    """One row per player uid and matchday from feed rows that carry their ``player_uid``.

    Namesakes can share a uid: the row published last wins, then the greatest source id (``won_by``).
    ``source_ids`` counts those that met."""
    played = rows.withColumn("is_unrated", F.col("status") == "unrated")
    merged = played.groupBy("player_uid", "season", "matchday").agg(
        F.max_by(F.struct(*MATCHDAY_VALUES, F.col("source_id").alias("won_by")), F.struct("published_at", "source_id")).alias("won"),
        F.count("*").alias("source_ids"),
    )
    return merged.select("player_uid", "season", "matchday", "won.*", "source_ids")


def absence_spells(fact: DataFrame) -> DataFrame:
    """Every run of matchdays without playing, from a player's first match of the season on.

    A spell lies between two successive matches of a player, or between the last one and the
    season's end; matchdays are those that anybody has, and rows of absent players count for nothing."""
    seasons = fact.groupBy("season").agg(F.array_sort(F.collect_set("matchday")).alias("days"))  # a few dozen
    played = fact.where(F.col("status") != "absent").join(seasons, "season").withColumn("at", F.array_position("days", F.col("matchday")))
    following = F.lead("at").over(Window.partitionBy("source_id", "season").orderBy("at"))
    gaps = played.withColumn("next", following).withColumn("until", F.coalesce("next", F.size("days") + 1))
    return gaps.where(F.col("until") > F.col("at") + 1).select(
        "source_id",
        "season",
        F.element_at("days", (F.col("at") + 1).cast("int")).alias("from_matchday"),
        F.element_at("days", (F.col("until") - 1).cast("int")).alias("to_matchday"),
        (F.col("until") - F.col("at") - 1).cast("long").alias("missed"),
        F.col("next").isNull().alias("is_open"),
    )


AUDITED = ("goals", "assists", "yellow_cards", "red_cards", "own_goals")


def history_audit(history: DataFrame, rollup: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Player seasons of the history workbooks against those of the rating feed: differences are feed minus history.

    ``history`` has valid typed rows, of which the last (path, row_no) of a player season counts.
    Mean ratings in workbooks are rounded to two decimals, hence the tolerance."""
    values = F.struct("rated_apps", "mean_rating", *AUDITED)
    old = history.where("source_id <> 0").groupBy("season", "source_id").agg(F.max_by(values, F.struct("path", "row_no")).alias("h"))
    new = rollup.where("source_id <> 0").select("season", "source_id", F.struct("rated", "mean_rating", *AUDITED).alias("f"))
    both = F.col("h").isNotNull() & F.col("f").isNotNull()
    apps = (F.col("f.rated") - F.col("h.rated_apps")).cast("long")
    rating = F.when((F.col("h.rated_apps") > 0) & (F.col("f.rated") > 0), F.round(F.col("f.mean_rating") - F.col("h.mean_rating"), 6))
    counts = {c: (F.col(f"f.{c}") - F.col(f"h.{c}")).cast("long") for c in AUDITED}
    same = both & (F.coalesce(F.abs(rating), F.lit(0.0)) < tolerance)
    for difference in (apps, *counts.values()):
        same = same & (difference == 0)
    return old.join(new, ["season", "source_id"], "full").select(
        "season",
        "source_id",
        F.when(both, "both").when(F.col("h").isNotNull(), "history").otherwise("feed").alias("found_in"),
        apps.alias("apps_diff"),
        rating.alias("rating_diff"),
        *(d.alias(f"{c}_diff") for c, d in counts.items()),
        F.coalesce(same, F.lit(False)).alias("agrees"),
    )


def rating_distribution(fact: DataFrame, min_obs: int = 10, roles=("P", "D", "C")) -> DataFrame:
    """Count, mean, sample deviation and rating histogram per player season."""
    per_rating = fact.where(F.col("rating").isNotNull()).groupBy("source_id", "season", "rating").agg(
        F.count("*").alias("cnt"),
        F.max_by(F.upper(strip_space(F.col("role"))), "matchday").alias("role_at"),
        F.max("matchday").alias("last_md"),
    )
    agg = per_rating.groupBy("source_id", "season").agg(
        F.max_by("role_at", "last_md").alias("role"),
        F.sum("cnt").alias("n"),
        F.array_sort(F.collect_list(F.struct("rating", "cnt"))).alias("ratings"),
    )

    def total(value: Callable[[Column], Column]) -> Column:
        """Sum over the histogram, which is bounded by the distinct ratings."""
        return F.aggregate("ratings", F.lit(0.0), lambda s, r: s + r["cnt"] * value(r["rating"]))

    known = agg.where(F.col("role").isin(*roles)).withColumn("mean", total(lambda r: r) / F.col("n"))
    stddev = F.when(F.col("n") > 1, F.sqrt(total(lambda r: (r - F.col("mean")) * (r - F.col("mean"))) / (F.col("n") - 1)))
    return known.select(
        "source_id", "season", "role", "n", "mean", stddev.alias("stddev"), F.map_from_entries("ratings").alias("histogram"), (F.col("n") >= min_obs).alias("enough")
    )


def rating_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of ratings per role and season."""
    q = F.percentile_approx("rating", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (
        fact.where(F.col("rating").isNotNull())
        .withColumn("role", F.upper(strip_space(F.col("role"))))
        .groupBy("role", "season")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("role", "season", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75", "q90"])])
    )


def team_matchday_summary(fact: DataFrame) -> DataFrame:
    team = F.upper(strip_space(F.col("team")))
    return (
        fact.withColumn("team", team)
        .where(F.col("team").isNotNull() & (F.col("team") != ""))
        .groupBy("team", "season", "matchday")
        .agg(
            F.count("rating").alias("rated"),
            F.avg("rating").alias("mean_rating"),
            F.coalesce(F.sum("goals"), F.lit(0)).cast("bigint").alias("goals"),
            F.coalesce(F.sum("assists"), F.lit(0)).cast("bigint").alias("assists"),
            F.count_if(F.col("booked")).alias("booked"),
            F.count_if(F.col("sent_off")).alias("sent_off"),
        )
    )


def player_matchday_scores(fact: DataFrame, weights: dict[str, float], *more: str) -> DataFrame:
    """Points of every player matchday under one rule set, NULL unless rated, with ``more`` columns of the fact."""
    return fact.select(
        *FACT_KEY, "status", F.when(F.col("status") == "rated", matchday_points(weights)).alias("points"), "rating", *more
    )


def player_form_rolling(scores: DataFrame, window: int = 5) -> DataFrame:
    """Mean rating and points over each player's last ``window`` rated matchdays."""
    w = Window.partitionBy("source_id", "season").orderBy("matchday").rowsBetween(-(window - 1), 0)
    return (
        scores.where(F.col("status") == "rated")
        .select(
            "source_id",
            "season",
            "matchday",
            F.count("*").over(w).cast("int").alias("window_n"),
            F.avg("rating").over(w).alias("form_rating"),
            F.avg("points").over(w).alias("form_points"),
        )
    )


def rating_correction_audit(feed: DataFrame) -> DataFrame:
    """Repeats, corrections and delivery span per season and matchday."""
    cols = feed.columns
    copies = feed.groupBy(*cols).agg(F.count("*").alias("copies"))
    per_player = copies.groupBy("season", "matchday", "source_id").agg(
        F.sum("copies").alias("deliveries"),
        F.count("*").alias("distinct_rows"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
    )
    out = per_player.groupBy("season", "matchday").agg(
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.sum("distinct_rows").cast("bigint").alias("distinct_rows"),
        F.count(F.col("source_id")).alias("players"),
        F.count_if(F.col("distinct_rows") > 1).alias("corrected"),
        F.min("first_published").alias("first_published"),
        F.max("last_published").alias("last_published"),
    )
    span = F.expr("timestampdiff(MICROSECOND, first_published, last_published)") / F.lit(3600.0 * 1e6)
    return out.select(
        "season",
        "matchday",
        "deliveries",
        (F.col("deliveries") - F.col("distinct_rows")).alias("repeats"),
        "players",
        "corrected",
        "first_published",
        "last_published",
        span.alias("span_hours"),
    )


def column_availability(feed: DataFrame) -> DataFrame:
    """Non-NULL counts per column, plus whether score differs from rating."""
    cols = feed.columns
    differ = F.count_if(F.col("rating").isNotNull() & F.col("score").isNotNull() & (F.col("rating") != F.col("score")))
    counts = feed.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(cols)], differ.alias("differ"))
    pairs = [F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("non_null")) for i, c in enumerate(cols)]
    pairs.append(F.struct(F.lit("rating_vs_score").alias("column"), F.col("differ").alias("non_null")))
    return counts.select(F.inline(F.array(*pairs))).select("column", "non_null", (F.col("non_null") > 0).alias("available"))


SCORE_FEATURES = (
    "goals",
    "assists",
    "own_goals",
    "pens_scored",
    "pens_missed",
    "pens_saved",
    "goals_conceded",
    "booked",
    "sent_off",
    "clean_sheet",
)


def infer_score_weights(fact: DataFrame, features=SCORE_FEATURES) -> DataFrame:
    """Least-squares weights (no intercept) of score - rating on event counts.

    The normal equations X'X and X'y are summed in one distributed
    aggregation; only the small feature-by-feature system is solved locally."""
    rows = fact.where(F.col("rating").isNotNull() & F.col("score").isNotNull())
    x = [
        (F.when(F.col(f), 1.0).otherwise(0.0) if dict(fact.dtypes)[f] == "boolean" else F.coalesce(F.col(f).cast("double"), F.lit(0.0))).alias(f)
        for f in features
    ]
    data = rows.select(*x, (F.col("score") - F.col("rating")).alias("y"))
    k = len(features)
    sums = [F.sum(F.col(features[i]) * F.col(features[j])).alias(f"xx_{i}_{j}") for i in range(k) for j in range(i, k)]
    sums += [F.sum(F.col(features[i]) * F.col("y")).alias(f"xy_{i}") for i in range(k)]
    r = data.agg(F.count("*").alias("n"), *sums).first()
    n = int(r["n"])
    xtx = np.zeros((k, k))
    xty = np.zeros(k)
    for i in range(k):
        xty[i] = r[f"xy_{i}"] or 0.0
        for j in range(i, k):
            xtx[i, j] = xtx[j, i] = r[f"xx_{i}_{j}"] or 0.0
    weights = np.linalg.lstsq(xtx, xty, rcond=None)[0] if n else np.full(k, np.nan)
    spark = fact.sparkSession
    out = [(f, float(round(w, 9)) if n else None, n) for f, w in zip(features, weights)]
    return spark.createDataFrame(out, "feature string, weight double, rows bigint")
