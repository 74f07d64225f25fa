"""Squads bought by league managers: changes, free players, prices and best elevens.

A squad is the set of distinct players that a manager holds in a league and
season; it has a few dozen players at most, so it can be held as an array.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pitchlake.functions.cells import strip_space
from pitchlake.functions.scoring import round3
from pitchlake.operators.league import LINEUP, SQUAD, player_seasons

#: Players of each role in a full squad.
QUOTA = {"P": 3, "D": 8, "C": 8, "A": 6}
#: Defenders, midfielders and attackers that may play beside one keeper.
FORMATIONS = [(d, c, a) for d in (3, 4, 5) for c in (3, 4, 5) for a in (1, 2, 3) if d + c + a == 10]


def transfer_activity(rosters: DataFrame, before: str, after: str) -> DataFrame:
    """Players kept, joined and left per manager between two seasons.

    A manager without a squad in one of them has an empty one there."""

    def squad(season: str) -> Column:
        return F.collect_set(F.when(F.col("season") == season, F.col("source_id")))

    both = rosters.where(F.col("season").isin(before, after)).groupBy("league", "manager").agg(squad(before).alias("old"), squad(after).alias("new"))
    kept, joined, left = F.array_intersect("old", "new"), F.array_except("new", "old"), F.array_except("old", "new")
    return both.select(
        "league", F.lit(after).alias("season"), "manager",
        F.size(kept).cast("bigint").alias("n_kept"), F.size(joined).cast("bigint").alias("n_joined"), F.size(left).cast("bigint").alias("n_left"),
        F.sort_array(joined).alias("joined_ids"), F.sort_array(left).alias("left_ids"),
    )


def season_points(fact: DataFrame, points: Column) -> DataFrame:
    """(season, source_id, role, rated, points): players with a rated matchday and a known role.

    The role is that of the season's last matchday; ``points`` is a column over ``fact``."""
    rated = F.col("rating").isNotNull()
    players = fact.groupBy("season", "source_id").agg(
        F.upper(strip_space(F.max_by("role", "matchday"))).alias("role"),
        F.count_if(rated).alias("rated"),
        round3(F.coalesce(F.sum(F.when(rated, points)), F.lit(0.0))).alias("points"),
    )
    return players.where((F.col("rated") > 0) & F.col("role").isin(*QUOTA))


def free_agents(rosters: DataFrame, players: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best players per league, season and role that no squad there holds.

    ``players`` is a result of :func:`season_points`.  With n players of a role owned
    in a league, its k best free ones are among the season's n + k best, so a
    league meets only those and never the whole player list."""
    order = Window.partitionBy("season", "role").orderBy(F.desc("points"), "source_id")
    ranked = players.withColumn("place", F.row_number().over(order))
    owned = rosters.select("league", "season", "source_id").distinct()
    counts = owned.join(players.select("season", "source_id", "role"), ["season", "source_id"]).groupBy("league", "season", "role").agg(F.count("*").alias("n"))
    roles = rosters.select("league", "season").distinct().select("*", F.explode(F.array(*map(F.lit, QUOTA))).alias("role"))
    places = roles.join(counts, ["league", "season", "role"], "left").select(
        "league", "season", "role", F.explode(F.sequence(F.lit(1), (F.coalesce("n", F.lit(0)) + k).cast("int"))).alias("place")
    )
    free = places.join(ranked, ["season", "role", "place"]).join(owned, ["league", "season", "source_id"], "left_anti")
    best = Window.partitionBy("league", "season", "role").orderBy("place")
    return free.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "league", "season", "role", "rank", "source_id", "rated", "points"
    )


def auction_values(players: DataFrame, managers: int = 10, credits: int = 500, least: int = 1) -> DataFrame:
    """What each player is worth when a league's credits follow the points above the best player left unsold.

    ``players`` is a result of :func:`season_points`.  A role with fewer players than
    the squads need has its least points as the level."""
    first_left = F.create_map(*(F.lit(v) for role, n in QUOTA.items() for v in (role, managers * n + 1)))
    order = Window.partitionBy("season", "role").orderBy(F.desc("points"), "source_id")
    best = players.withColumn("place", F.row_number().over(order)).where(F.col("place") <= managers * max(QUOTA.values()) + 1)
    unsold = best.where(F.col("place") == first_left[F.col("role")]).select("season", "role", F.col("points").alias("unsold"))
    levels = players.groupBy("season", "role").agg(F.min("points").alias("lowest")).join(unsold, ["season", "role"], "left")
    level = F.coalesce("unsold", "lowest")
    valued = players.join(levels, ["season", "role"]).withColumn("surplus", F.greatest(F.col("points") - level, F.lit(0.0)))
    totals = valued.groupBy("season").agg(F.sum("surplus").alias("total"))
    spare = float(managers * (credits - least * sum(QUOTA.values())))
    value = F.when(F.col("total") > 0, least + spare * F.col("surplus") / F.col("total")).otherwise(F.lit(float(least)))
    return valued.join(totals, "season").select("season", "source_id", "role", "points", "surplus", value.alias("value"))


def auction_sheet(listed: DataFrame, names: DataFrame, facts: DataFrame, season: str, n: int = 4) -> DataFrame:
    """Every listed player's team, role and price beside what they did in the last ``n`` seasons before this one.

    Means are weighted by rated matches.  A player who never had one stays, without means."""
    past = facts.where(F.col("season") < season)
    latest = past.select("season").distinct().orderBy(F.desc("season")).limit(n)
    played = past.join(latest, "season", "left_semi").where("rated_apps > 0")

    def mean(value: str) -> Column:
        return (F.sum(F.col(value) * F.col("rated_apps")) / F.sum(F.when(F.col(value).isNotNull(), F.col("rated_apps")))).alias(value)

    known = played.groupBy("player_uid").agg(
        F.count("*").alias("seasons"),
        F.sum("rated_apps").alias("apps"),
        mean("mean_rating"),
        mean("league_score"),
        F.max("season").alias("last_season"),
        F.max_by("league_score", "season").alias("last_score"),
    )
    none = F.lit(0).cast("long")
    return listed.join(names.select("player_uid", "name"), "player_uid").join(known, "player_uid", "left").select(
        "player_uid", "name", "team", "role", "price_current", "market_value",
        F.coalesce("seasons", none).alias("seasons"), F.coalesce("apps", none).alias("apps"),
        "mean_rating", "league_score", "last_season", "last_score",
    )


def auction_review(rosters: DataFrame, values: DataFrame) -> DataFrame:
    """What every squad cost against what its players turned out to be worth, with best and worst buy.

    ``values`` is a result of :func:`auction_values`; players without a value are worth nothing.
    Of repeated squad rows the greatest price counts."""
    bought = rosters.groupBy(*SQUAD, "source_id").agg(F.max(F.coalesce("price", F.lit(0))).alias("price"))
    rows = bought.join(values.select("season", "source_id", "value"), ["season", "source_id"], "left")
    rows = rows.withColumn("worth", F.coalesce("value", F.lit(0.0))).withColumn("gain", F.round(F.col("worth") - F.col("price"), 6))
    squads = rows.groupBy(*SQUAD).agg(
        F.count("*").alias("players"),
        F.sum("price").alias("paid"),
        F.sum("worth").alias("worth"),
        F.min(F.struct((-F.col("gain")).alias("loss"), "source_id", "gain")).alias("best"),
        F.min(F.struct("gain", "source_id")).alias("worst"),
    )
    return squads.select(
        *SQUAD,
        "players",
        "paid",
        "worth",
        (F.col("worth") - F.col("paid")).alias("gain"),
        F.col("best.source_id").alias("best_buy"),
        F.col("best.gain").alias("best_gain"),
        F.col("worst.source_id").alias("worst_buy"),
        F.col("worst.gain").alias("worst_gain"),
    )


#: The most players of each role that an eleven may hold, in the order of QUOTA.
MOST = {"P": 1, "D": 5, "C": 5, "A": 3}


def _best_with_choices(players: str) -> Column:
    """The best total of a legal eleven when some players can take more than one role; NULL if there is none.

    ``players`` is an array of (roles, points).  Every number of players by role, up to the
    most allowed, keeps its best total so far; a player extends each of them in each of their roles."""
    steps, cells = {}, 1
    for role in reversed(MOST):
        steps[role] = cells
        cells *= MOST[role] + 1

    def taken(at: Column, role: str) -> Column:
        return F.floor(at / steps[role]) % (MOST[role] + 1)

    def add(totals: Column, player: Column) -> Column:
        def cell(total: Column, at: Column) -> Column:
            ways = [
                F.when(F.array_contains(player["roles"], role) & (taken(at, role) > 0), F.get(totals, at - step) + player["points"])
                for role, step in steps.items()
            ]
            return F.greatest(total, *ways)

        return F.transform(totals, cell)

    start = F.concat(F.array(F.lit(0.0)), F.array_repeat(F.lit(None).cast("double"), cells - 1))
    totals = F.aggregate(players, start, add)
    elevens = [steps["P"] + d * steps["D"] + c * steps["C"] + a * steps["A"] for d, c, a in FORMATIONS]
    return F.array_max(F.transform(F.array(*map(F.lit, elevens)), lambda at: F.get(totals, at)))


def best_possible_lineups(scores: DataFrame, rosters: DataFrame, fact: DataFrame, points: Column) -> DataFrame:
    """The best total that a legal eleven of the squad could have had, beside the fielded one.

    ``scores`` has one row per line-up with its ``player_points``.  A player listed with
    several roles in one squad can be picked once, in any of them.  A squad's players bring
    their whole season to it, so every line-up meets one row and not one for each player."""
    scored = fact.select("source_id", "season", "matchday", points.alias("points")).where("points IS NOT NULL")
    days = player_seasons(scored, "points")
    listed = rosters.groupBy(*SQUAD, "source_id").agg(F.sort_array(F.collect_set("role")).alias("roles")).join(days, ["season", "source_id"], "left")
    squads = listed.groupBy(*SQUAD).agg(F.collect_list(F.struct("roles", "days")).alias("squad"))

    def on_day(p: Column) -> Column:
        return F.struct(p["roles"].alias("roles"), F.coalesce(p["days"]["points"][F.col("matchday")], F.lit(0.0)).alias("points"))

    rows = scores.select(*LINEUP, F.col("player_points").alias("fielded")).join(squads, list(SQUAD), "left")
    rows = rows.select(*LINEUP, "fielded", F.filter(F.transform("squad", on_day), lambda p: F.size(p["roles"]) > 0).alias("players"))

    def of(role: str) -> Column:
        points = F.transform(F.filter("players", lambda p: F.get(p["roles"], F.lit(0)) == role), lambda p: p["points"])
        return F.sort_array(points, asc=False).alias(role)

    sides = rows.select("*", F.exists("players", lambda p: F.size(p["roles"]) > 1).alias("choices"), *map(of, QUOTA))

    def best(role: str, n: int) -> Column:
        """NULL if the squad has fewer than ``n`` players of the role."""
        return F.when(F.size(role) >= n, F.aggregate(F.slice(role, 1, n), F.lit(0.0), lambda total, p: total + p))

    totals = [best("P", 1) + best("D", d) + best("C", c) + best("A", a) for d, c, a in FORMATIONS]
    total = F.when(F.col("choices"), _best_with_choices("players")).otherwise(F.greatest(*totals))
    out = sides.select(*LINEUP, round3(F.col("fielded")).alias("fielded_total"), round3(total).alias("best_total"))
    return out.withColumn("lost", round3(F.col("best_total") - F.col("fielded_total")))


#: Players of each role on the bench.
BENCH = {"P": 1, "D": 2, "C": 2, "A": 2}


def recommended_lineups(rosters: DataFrame, fact: DataFrame, points: Column, season: str) -> DataFrame:
    """The eleven, captain and ordered bench that each squad should field next.

    A player is expected to get their mean points over all matchdays of the season so far, those
    without points included.  The formation with the greatest expected total wins; the captain is
    the starter with the best mean rating.  Squads without a legal eleven get no rows.  A player
    listed with several roles counts under the first of P, D, C and A."""
    played = fact.where(F.col("season") == season)
    days = played.agg(F.count_distinct("matchday").alias("days"))  # one row
    form = played.groupBy("source_id").agg(F.sum(points).alias("points"), F.round(F.avg("rating"), 6).alias("mean_rating"))
    form = form.join(F.broadcast(days)).select("source_id", "mean_rating", F.round(F.col("points") / F.col("days"), 6).alias("expected"))
    place = F.array_position(F.array(*map(F.lit, QUOTA)), F.col("role"))
    own = rosters.where((F.col("season") == season) & F.col("role").isin(*QUOTA)).groupBy(*SQUAD, "source_id").agg(F.min_by("role", place).alias("role"))
    rows = own.join(form, "source_id", "left").withColumn("expected", F.coalesce("expected", F.lit(0.0)))
    player = F.struct((-F.col("expected")).alias("order"), "source_id", "role", "expected", "mean_rating")
    squads = rows.groupBy(*SQUAD).agg(*(F.sort_array(F.collect_list(F.when(F.col("role") == r, player))).alias(r) for r in QUOTA))

    def eleven(d: int, c: int, a: int) -> Column:
        numbers = {"P": 1, "D": d, "C": c, "A": a}
        full = F.lit(True)
        for role, n in numbers.items():
            full = full & (F.size(role) >= n)
        starters = F.concat(*(F.slice(role, 1, n) for role, n in numbers.items()))
        bench = F.concat(*(F.slice(role, n + 1, BENCH[role]) for role, n in numbers.items()))
        total = F.round(F.aggregate(starters, F.lit(0.0), lambda t, p: t + p["expected"]), 6)
        return F.when(full, F.struct(total.alias("total"), F.lit(d).alias("d"), F.lit(c).alias("c"), starters.alias("starters"), F.sort_array(bench).alias("bench")))

    best = squads.select(*SQUAD, F.array_max(F.array(*(eleven(*f) for f in FORMATIONS))).alias("e")).where("e IS NOT NULL").select(*SQUAD, "e.*")
    by_rating = F.transform("starters", lambda p: F.struct(p["mean_rating"].isNull().alias("unrated"), (-p["mean_rating"]).alias("rating"), p["source_id"].alias("source_id")))
    captain = F.array_min(by_rating)["source_id"]
    chosen = F.concat(
        F.transform("starters", lambda p: F.struct(p["source_id"].alias("source_id"), p["role"].alias("role"), F.lit(None).cast("int").alias("bench_order"), p["expected"].alias("expected"))),
        F.transform("bench", lambda p, i: F.struct(p["source_id"].alias("source_id"), p["role"].alias("role"), (i + 1).alias("bench_order"), p["expected"].alias("expected"))),
    )
    return best.select(*SQUAD, captain.alias("captain"), F.inline(chosen)).select(
        *SQUAD, "source_id", "role", "bench_order", (F.col("source_id") == F.col("captain")).alias("is_captain"), "expected"
    )


def _defence_bonus(mean: np.ndarray) -> np.ndarray:
    return np.where(mean > 6, 0.5 * np.ceil((mean - 6) / 0.25), 0.0)


def expected_bonus(defenders: list[np.ndarray]) -> float:
    """Expected defence bonus when each defender gets one of their ratings, all equally likely."""
    sums, chances = np.zeros(1), np.ones(1)
    for ratings in defenders:
        values, counts = np.unique(np.asarray(ratings, float), return_counts=True)
        sums, at = np.unique(np.add.outer(sums, values), return_inverse=True)
        chances = np.bincount(at.ravel(), np.outer(chances, counts / counts.sum()).ravel())
    return float(_defence_bonus(sums / len(defenders)) @ chances)


def expected_defence_bonus(rosters: DataFrame, fact: DataFrame, least_rated: int = 10, needed: int = 4) -> DataFrame:
    """Expected defence bonus of every squad's best defenders by mean rating, and that of their means.

    Both are NULL for a squad with fewer than ``needed`` defenders rated ``least_rated`` times."""
    players = (
        fact.where("rating IS NOT NULL")
        .groupBy("season", "source_id")
        .agg(F.avg("rating").alias("mean"), F.collect_list("rating").alias("ratings"))
        .where(F.size("ratings") >= least_rated)
    )
    own = rosters.groupBy(*SQUAD, "source_id").agg(F.bool_or(F.col("role") == "D").alias("defends"))
    candidate = F.when(F.col("defends") & F.col("mean").isNotNull(), F.struct((-F.round("mean", 6)).alias("order"), "source_id", "mean", "ratings"))
    squads = own.join(players, ["season", "source_id"], "left").groupBy(*SQUAD).agg(F.slice(F.sort_array(F.collect_list(candidate)), 1, needed).alias("best"))

    @F.pandas_udf("double")
    def expected(ratings: pd.Series) -> pd.Series:
        return ratings.map(lambda r: expected_bonus(list(r)) if r is not None and len(r) == needed else None).astype("float64")

    mean = F.round(F.aggregate("best.mean", F.lit(0.0), lambda total, m: total + m) / needed, 6)
    of_means = F.when(mean > 6, F.lit(0.5) * F.ceil((mean - 6) / 0.25)).otherwise(F.lit(0.0))
    return squads.select(
        *SQUAD,
        F.col("best.source_id").alias("defenders"),
        expected(F.col("best.ratings")).alias("expected_bonus"),
        F.when(F.size("best") == needed, of_means.cast("double")).alias("bonus_of_means"),
    )
