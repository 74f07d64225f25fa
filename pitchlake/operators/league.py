"""League play over recorded line-ups and fixtures of many leagues.

A line-up is keyed by ``(league, season, matchday, manager)``.  The rows of
submissions are shuffled once, by squad, and substitutions and modifiers are worked
out for many squads at a time.  The work spreads over leagues and managers; a very
large league only adds squads, never a bigger group.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import StructField, StructType

from pitchlake.functions.lineups import LINEUP, CountedLineups, fielded_rows, live_summaries, summaries
from pitchlake.functions.scoring import round3
from pitchlake.session import written_table

FIXTURE = ("league", "season", "matchday", "home")
SQUAD = ("league", "season", "manager")
#: Lots of squads for each shuffle partition; the players of one lot are worked out together.
LOTS = 32


def latest_submission(rows: DataFrame) -> DataFrame:
    """Rows of each line-up's latest submission; keeps every column."""
    w = Window.partitionBy(*LINEUP)
    return rows.withColumn("_latest", F.max("submitted_at").over(w)).where(F.col("submitted_at") == F.col("_latest")).drop("_latest")


def effective_lineups(lineups: DataFrame) -> DataFrame:
    """Rows of each line-up's latest submission, with ``starter``."""
    return latest_submission(lineups).select(
        *LINEUP,
        "source_id",
        "role",
        "bench_order",
        "is_captain",
        F.col("bench_order").isNull().alias("starter"),
        "submitted_at",
    )


def in_lineup_seasons(fact: DataFrame, lineups: DataFrame) -> DataFrame:
    """Rows of ``fact`` from seasons that have line-ups.

    The feed can go back many seasons before them.  As a filter on one small list, this reaches the
    deliveries before they are shuffled; a join would stay behind the choice of the latest ones."""
    seasons = lineups.select("season").distinct().agg(F.collect_list("season")).scalar()
    return fact.where(F.array_contains(seasons, F.col("season")))


def _season_lists(fact: DataFrame, *values: str) -> DataFrame:
    """One row per player and season with a list of its matchdays, and one for each of ``values`` in the same order.

    Matchdays are sorted: most players then have much the same list, which takes little room in a shuffle."""
    days = ("matchday", *values)
    rows = fact.where("matchday IS NOT NULL").groupBy("season", "source_id").agg(F.sort_array(F.collect_list(F.struct(*days))).alias("d"))
    return rows.select("season", "source_id", *(F.col(f"d.{c}").alias(c) for c in days))


def player_seasons(fact: DataFrame, *values: str) -> DataFrame:
    """One row per player and season with ``days``: for each of ``values``, a map from matchdays to it."""
    return _season_lists(fact, *values).select("season", "source_id", F.struct(*(F.map_from_arrays("matchday", v).alias(v) for v in values)).alias("days"))


def submitted_lineups(lineups: DataFrame) -> DataFrame:
    """One row per line-up, with its ``squad`` and the ``players`` of its latest submission.

    Rows lie by squad, so that they can meet what is known of it without another shuffle."""
    rows = lineups.where("submitted_at IS NOT NULL").select(F.struct(*SQUAD).alias("squad"), "matchday", "submitted_at", "bench_order", "source_id", "role", "is_captain")
    by_hash = F.xxhash64("squad", "matchday").alias("_hash")  # rows sort much faster by a number first
    sent = rows.repartition("squad").groupBy(by_hash, "squad", "matchday").agg(
        F.max("submitted_at").alias("submitted_at"),
        F.collect_list(F.struct("bench_order", "source_id", "role", "is_captain", F.col("submitted_at").alias("at"))).alias("players"),
    )
    return sent.select("squad", "matchday", "submitted_at", F.filter("players", lambda p: p["at"] == F.col("submitted_at")).alias("players"))


def _starts(p: Column) -> Column:
    return p["bench_order"].isNull()


def _counted(lineups: DataFrame, fact: DataFrame, values: list[str], work: Callable[[CountedLineups], pa.Table], found: list[StructField]) -> DataFrame:
    """The keys of each line-up and what ``work`` finds from its players and ``values`` of the fact.

    Whole squads are dealt to many small lots.  Line-up rows go to their lot once, and each lot gets
    the seasons of its players, instead of every line-up row going to its player and back."""
    lots = LOTS * int(lineups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = lineups.where("submitted_at IS NOT NULL").select(
        F.pmod(F.xxhash64(*SQUAD), F.lit(lots)).alias("lot"), *LINEUP, "submitted_at", "bench_order", "source_id", "role", "is_captain"
    )
    owned = rows.select("lot", "season", "source_id").distinct()
    known = owned.join(_season_lists(fact, *values), ["season", "source_id"])
    known = known.select(*(F.col(c).alias(c) for c in ("lot", "season", "source_id", "matchday", *values)))  # columns of its own, not those of ``rows``

    def of_lot(players: pa.Table, seasons: pa.Table) -> pa.Table:
        return work(CountedLineups(players, seasons))

    schema = StructType([*(lineups.schema[c] for c in LINEUP), *found])
    return rows.groupBy("lot").cogroup(known.groupBy("lot")).applyInArrow(of_lot, schema)


def fielded_lineups(lineups: DataFrame, fact: DataFrame, points: tuple[str, ...] = (), max_changes: int = 5) -> DataFrame:
    """One row per line-up with what bonuses, modifiers and totals need of the players fielded after substitutions.

    ``points`` are columns of the fact to sum over them, NULL adding nothing."""
    f = in_lineup_seasons(fact, lineups).select("source_id", "season", "matchday", "rating", is_carded().alias("carded"), *points)
    f = f.where(F.coalesce("rating", *points).isNotNull())  # other matchdays count like those that the feed lacks
    counts = ("fielded", "came_in", "unreplaced", "played", "cards", "defenders", "midfielders")
    found = StructType.fromDDL(", ".join([*(f"{c} bigint" for c in counts), "best4 double, mid_total double, captain double", *(f"{c} double" for c in points)]))
    return _counted(lineups, f, ["rating", "carded", *points], lambda some: summaries(some, points, max_changes), found.fields)


def fielded_players(lineups: DataFrame, fact: DataFrame, max_changes: int = 5) -> DataFrame:
    """Fielded players of every line-up, with ``came_in`` and their rating."""
    found = [lineups.schema["source_id"], lineups.schema["role"], *StructType.fromDDL("came_in boolean, rating double").fields]
    return _counted(lineups, in_lineup_seasons(fact, lineups), ["rating"], lambda some: fielded_rows(some, max_changes), found)


def apply_substitutions(lineup_rows: DataFrame, fact: DataFrame, max_changes: int = 5) -> DataFrame:
    """:func:`fielded_players` of counted line-ups."""
    return fielded_players(lineup_rows, fact, max_changes)


def _defence_bonus(mean: Column) -> Column:
    return F.when(mean.isNull() | (mean <= 6.0), F.lit(0.0)).otherwise(F.lit(0.5) * F.ceil((mean - 6.0) / 0.25)).cast("double")


def is_carded() -> Column:
    return F.coalesce(F.col("booked"), F.lit(False)) | F.coalesce(F.col("sent_off"), F.lit(False))


def lineup_keys(lineup_rows: DataFrame) -> DataFrame:
    return lineup_rows.select(*LINEUP).distinct()


def defence_modifier(lineups: DataFrame) -> DataFrame:
    """Bonus from the mean of the four best rated defenders of :func:`fielded_lineups`."""
    return lineups.select(*LINEUP, "defenders", "best4", _defence_bonus(F.col("best4")).alias("modifier"))


def captain_modifier(lineup_rows: DataFrame, fact: DataFrame) -> DataFrame:
    """Captain's rating minus 6 (0 when unrated, absent or no captain)."""
    caps = lineup_rows.where(F.col("is_captain")).groupBy(*LINEUP).agg(F.min("source_id").alias("captain"))
    keys = lineup_keys(lineup_rows)
    f = fact.select(F.col("source_id").alias("captain"), "season", "matchday", "rating")
    out = keys.join(caps, list(LINEUP), "left").join(f, ["captain", "season", "matchday"], "left")
    rating = F.when(F.col("captain").isNotNull(), F.col("rating"))
    return out.select(
        *LINEUP, "captain", rating.alias("rating"), F.coalesce(rating - 6.0, F.lit(0.0)).alias("modifier")
    )


def fair_play_bonus(lineups: DataFrame, bonus: float = 1.0, eleven: int = 11) -> DataFrame:
    """One point when eleven rated players of :func:`fielded_lineups` took the field and none was carded."""
    fair = (F.col("played") == eleven) & (F.col("cards") == 0)
    return lineups.select(*LINEUP, "played", "cards", F.when(fair, F.lit(bonus)).otherwise(F.lit(0.0)).alias("bonus"))


def distinct_fixtures(fixtures: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return fixtures.dropDuplicates([*by, *FIXTURE])


def midfield_modifier(lineups: DataFrame, fixtures: DataFrame, pad: float = 5.0, step: float = 2.0) -> DataFrame:
    """Midfield duel per fixture of :func:`fielded_lineups`, padding the shorter side with ``pad`` per player."""
    mid = lineups.select(*LINEUP, F.col("midfielders").alias("n"), F.col("mid_total").alias("total"))
    fx = distinct_fixtures(fixtures).select(*FIXTURE, "away")
    home = mid.select("league", "season", "matchday", F.col("manager").alias("home"), F.col("n").alias("hn"), F.col("total").alias("ht"))
    away = mid.select("league", "season", "matchday", F.col("manager").alias("away"), F.col("n").alias("an"), F.col("total").alias("at"))
    j = fx.join(home, ["league", "season", "matchday", "home"], "left").join(away, ["league", "season", "matchday", "away"], "left")
    hn, an = F.coalesce("hn", F.lit(0)), F.coalesce("an", F.lit(0))
    ht, at = F.coalesce("ht", F.lit(0.0)), F.coalesce("at", F.lit(0.0))
    home_sum = ht + F.greatest(an - hn, F.lit(0)) * pad
    away_sum = at + F.greatest(hn - an, F.lit(0)) * pad
    diff = home_sum - away_sum
    home_mod = F.signum(diff) * F.floor(F.abs(diff) / step)
    return j.select(
        "league", "season", "matchday", "home", "away",
        home_sum.alias("home_sum"), away_sum.alias("away_sum"),
        home_mod.cast("double").alias("home_mod"), (-home_mod).cast("double").alias("away_mod"),
    )


def fixture_sides(fixtures: DataFrame) -> DataFrame:
    """Two rows per fixture: (league, season, matchday, manager, opponent, is_home, is_neutral)."""
    fx = distinct_fixtures(fixtures)
    return fx.select(
        "league", "season", "matchday", "is_neutral",
        F.inline(F.array(
            F.struct(F.col("home").alias("manager"), F.col("away").alias("opponent"), F.lit(True).alias("is_home")),
            F.struct(F.col("away").alias("manager"), F.col("home").alias("opponent"), F.lit(False).alias("is_home")),
        )),
    )


def home_bonus(fixtures: DataFrame, bonus: float = 2.0) -> DataFrame:
    sides = fixture_sides(fixtures)
    return sides.select(
        "league", "season", "matchday", "manager", "is_home",
        F.when(F.col("is_home") & ~F.col("is_neutral"), F.lit(bonus)).otherwise(F.lit(0.0)).alias("bonus"),
    )


def goals_from_total(total: Column, threshold: float = 66.0, step: float = 6.0) -> Column:
    return F.when(total < threshold, F.lit(0)).otherwise(F.lit(1) + F.floor((total - threshold) / step)).cast("int")


def side_goals(own: Column, below: Column, threshold: float = 66.0, step: float = 6.0, low: float = 60.0) -> Column:
    """Goals of a side from its total; above ``low`` it scores at least once against a side ``below`` it."""
    goals = goals_from_total(own, threshold, step)
    return F.when((own > low) & below, F.greatest(goals, F.lit(1))).otherwise(goals).cast("int")


def lineup_scores(lineups: DataFrame, fact: DataFrame, points: Column | dict[str, Column], max_changes: int = 5, eleven: int = 11, fair_bonus: float = 1.0) -> DataFrame:
    """One row per counted line-up with everything its side's total needs.

    ``lineups`` are raw submissions; ``points`` is a column over ``fact`` giving
    a rated row's matchday points.

    If ``points`` has such a column for each of several rule sets, by name, there is one row
    per line-up and ``rule_set``; only the finished line-ups are repeated."""
    by = ["rule_set"] if isinstance(points, dict) else []
    scored = {f"points_{i}": c for i, c in enumerate(points.values())} if by else {"points": points}
    rows = fielded_lineups(lineups, fact.withColumns(scored), tuple(scored), max_changes)
    if by:
        own = [F.inline(F.array(*(F.struct(F.lit(name).alias("rule_set"), F.col(c).alias("player_points")) for name, c in zip(points, scored))))]
    else:
        own = [F.col("points").alias("player_points")]
    fair = (F.col("played") == eleven) & (F.col("cards") == 0)
    return rows.select(
        *LINEUP,
        *own,
        (F.col("fielded") > 0).alias("has_lineup"),
        F.col("came_in").alias("substitutions"),
        _defence_bonus(F.col("best4")).alias("defence_mod"),
        F.coalesce(F.col("captain") - 6.0, F.lit(0.0)).alias("captain_mod"),
        F.when(fair, F.lit(fair_bonus)).otherwise(F.lit(0.0)).alias("fair_play"),
        F.col("midfielders").alias("mid_n"),
        "mid_total",
    ).select(*by, *LINEUP, "has_lineup", "player_points", "substitutions", "defence_mod", "captain_mod", "fair_play", "mid_n", "mid_total")


def live_scores(lineups: DataFrame, fact: DataFrame, points: Column, max_changes: int = 5) -> DataFrame:
    """What every counted line-up has scored so far: its fielded players' points, without modifiers.

    ``waiting`` counts starters that the feed has not mentioned yet; ``updated_at`` is when the
    line-up or one of its players, bench included, was last heard of."""
    found = [*StructType.fromDDL("total double, waiting bigint").fields, StructField("updated_at", lineups.schema["submitted_at"].dataType)]
    rows = _counted(lineups, fact.withColumn("points", points), ["rating", "points", "published_at"], lambda some: live_summaries(some, max_changes), found)
    return rows.withColumn("total", round3(F.col("total")))


def fixture_results(scores: DataFrame, fixtures: DataFrame, home: float = 2.0, pad: float = 5.0, step: float = 2.0, threshold: float = 66.0, goal_step: float = 6.0, low: float = 60.0, by: tuple[str, ...] = ()) -> DataFrame:
    """Both sides of every fixture from the line-up scores: modifiers, total, goals, result.

    Each fixture meets its two line-ups through two joins of one row per
    line-up, then both sides are computed in one row and split in two.  Columns ``by`` of both
    inputs, such as a rule set, keep several versions of the same fixtures apart."""
    md = [*by, "league", "season", "matchday"]
    fx = distinct_fixtures(fixtures, by).select(*md, "home", "away", "is_neutral")
    parts = ["has_lineup", "player_points", "substitutions", "defence_mod", "captain_mod", "fair_play", "mid_n", "mid_total"]
    h = scores.select(*md, F.col("manager").alias("home"), *[F.col(c).alias(f"h_{c}") for c in parts])
    a = scores.select(*md, F.col("manager").alias("away"), *[F.col(c).alias(f"a_{c}") for c in parts])
    j = fx.join(h, [*md, "home"], "left").join(a, [*md, "away"], "left")

    def side(p: str, c: str, default):
        return F.coalesce(F.col(f"{p}_{c}"), F.lit(default))

    hn, an = side("h", "mid_n", 0), side("a", "mid_n", 0)
    diff = (side("h", "mid_total", 0.0) + F.greatest(an - hn, F.lit(0)) * pad) - (side("a", "mid_total", 0.0) + F.greatest(hn - an, F.lit(0)) * pad)
    home_mid = (F.signum(diff) * F.floor(F.abs(diff) / step)).cast("double")
    home_bonus = F.when(~F.col("is_neutral"), F.lit(home)).otherwise(F.lit(0.0))

    def total(p: str, mid: Column, bonus: Column) -> Column:
        s = side(p, "player_points", 0.0)
        for c in ("defence_mod", "captain_mod", "fair_play"):
            s = s + side(p, c, 0.0)
        return F.when(side(p, "has_lineup", False), round3(s + mid + bonus)).otherwise(F.lit(0.0))

    j = j.select(
        *md, "home", "away", "is_neutral", *[F.col(f"{p}_{c}") for p in "ha" for c in parts],
        home_mid.alias("home_mid"), home_bonus.alias("home_bonus"),
    )
    j = j.withColumns({"h_total": total("h", F.col("home_mid"), F.col("home_bonus")), "a_total": total("a", -F.col("home_mid"), F.lit(0.0))})

    def goals(own: str, opp: str) -> Column:
        return side_goals(F.col(own), F.col(opp) < low, threshold, goal_step, low)

    j = j.withColumns({"h_goals": goals("h_total", "a_total"), "a_goals": goals("a_total", "h_total")})

    def struct(p: str, q: str, me: str, other: str, is_home: bool, mid: Column, bonus: Column) -> Column:
        return F.struct(
            F.col(me).alias("manager"),
            F.col(other).alias("opponent"),
            F.lit(is_home).alias("is_home"),
            side(p, "has_lineup", False).alias("has_lineup"),
            side(p, "player_points", 0.0).alias("player_points"),
            side(p, "defence_mod", 0.0).alias("defence_mod"),
            side(p, "captain_mod", 0.0).alias("captain_mod"),
            side(p, "fair_play", 0.0).alias("fair_play"),
            mid.alias("midfield_mod"),
            side(p, "substitutions", 0).cast("bigint").alias("substitutions"),
            bonus.alias("home_bonus"),
            F.col(f"{p}_total").alias("total"),
            F.col(f"{p}_goals").alias("goals"),
            F.col(f"{q}_goals").alias("goals_against"),
        )

    out = j.select(
        *md,
        F.inline(F.array(
            struct("h", "a", "home", "away", True, F.col("home_mid"), F.col("home_bonus")),
            struct("a", "h", "away", "home", False, -F.col("home_mid"), F.lit(0.0)),
        )),
    )
    result = F.when(F.col("goals") > F.col("goals_against"), "W").when(F.col("goals") == F.col("goals_against"), "D").otherwise("L")
    points = F.when(result == "W", 3).when(result == "D", 1).otherwise(0)
    return out.withColumn("result", result).withColumn("points", points.cast("int"))


def placed(table: DataFrame, by: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """Adds each row's place within ``by`` when sorted by ``order``; rows level on all of it share a place.

    Places are counted within ranges of the sorted table and over the ranges before, so that no
    task has to sort a whole public league."""
    ranges = written_table(table.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()), "placed")
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy(*by, "_range").agg(F.count("*").alias("_n")).select(*by, "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_ahead"))
    within = F.rank().over(Window.partitionBy(*by, "_range").orderBy(*order))
    return ranges.join(sizes, [*by, "_range"]).select(*table.columns, (F.col("_ahead") + within).alias(name))


def rule_change_standings(results: DataFrame, current: str) -> DataFrame:
    """Final tables under every rule set, with the places gained against the ``current`` one.

    ``results`` has every fixture side under every ``rule_set``.  Managers with the same points and total share a place."""
    table = results.groupBy("rule_set", *SQUAD).agg(F.sum("points").alias("points"), F.round(F.sum("total"), 3).alias("total"))
    places = placed(table, ["rule_set", "league", "season"], [F.desc("points"), F.desc("total")], "place")
    now = places.where(F.col("rule_set") == current).select(*SQUAD, F.col("place").alias("now"))
    return places.join(now, list(SQUAD), "left").withColumn("places_gained", F.col("now") - F.col("place")).drop("now")


def manager_form(results: DataFrame, matchdays: int = 5) -> DataFrame:
    """Points and totals over each manager's last ``matchdays`` matchdays with a fixture, this one included."""
    sides = results.select(*LINEUP, "points", "total").repartition(*SQUAD)  # one shuffle for both steps
    days = sides.groupBy(*LINEUP).agg(F.sum("points").alias("points"), F.sum("total").alias("total"))
    w = Window.partitionBy(*SQUAD).orderBy("matchday").rowsBetween(1 - matchdays, 0)
    return days.select(
        *LINEUP, F.count("*").over(w).cast("int").alias("window_n"), F.sum("points").over(w).alias("form_points"), F.sum("total").over(w).alias("form_total")
    )


def own_totals(results: DataFrame) -> DataFrame:
    """League points and own total, without midfield duel and home bonus, of every manager's matchday with a fixture."""
    own = F.when(F.col("has_lineup"), round3(F.col("player_points") + F.col("defence_mod") + F.col("captain_mod") + F.col("fair_play")))
    return results.withColumn("own", F.coalesce(own, F.lit(0.0))).groupBy(*LINEUP).agg(F.sum("points").alias("points"), F.max("own").alias("own"))


def schedule_luck(results: DataFrame, low: float = 60.0) -> DataFrame:
    """League points against the mean points from meeting every other manager each matchday.

    Managers meet with their own totals, without midfield duel and home bonus.  Goals depend
    only on how many a total earns and on which side of ``low`` it lies, so managers are
    counted by these few grades and grades meet grades: the work never grows with the
    square of a league's size."""
    md = ["league", "season", "matchday"]
    days = own_totals(results)
    side = F.when(F.col("own") < low, -1).when(F.col("own") > low, 1).otherwise(0)
    days = days.select(*LINEUP, "points", goals_from_total(F.col("own")).alias("goals"), side.alias("side"))
    grades = days.groupBy(*md, "goals", "side").agg(F.count("*").alias("n"))
    others = grades.select(*md, F.col("goals").alias("o_goals"), F.col("side").alias("o_side"), F.col("n").alias("o_n"))

    def scored(goals: str, side: str, other: str) -> Column:
        return F.when((F.col(side) > 0) & (F.col(other) < 0), F.greatest(F.col(goals), F.lit(1))).otherwise(F.col(goals))

    mine, theirs = scored("goals", "side", "o_side"), scored("o_goals", "o_side", "side")
    won = F.when(mine > theirs, 3).when(mine == theirs, 1).otherwise(0)
    # a manager draws with their own grade, so taking them out of it takes one point
    met = F.sum("o_n") - 1
    expected = grades.join(others, md).groupBy(*md, "goals", "side").agg(
        F.when(met > 0, (F.sum(won * F.col("o_n")) - 1) / met).otherwise(F.lit(0.0)).alias("expected")
    )
    seasons = days.join(expected, [*md, "goals", "side"]).groupBy(*SQUAD).agg(
        F.count("*").alias("matchdays"), F.sum("points").alias("points"), F.sum("expected").alias("expected_points")
    )
    return seasons.withColumn("luck", F.col("points") - F.col("expected_points"))


def audit_rosters(rosters: DataFrame, quota=(("P", 3), ("D", 8), ("C", 8), ("A", 6)), size: int = 25, budget: int = 500) -> DataFrame:
    agg = rosters.groupBy(*SQUAD).agg(
        *[F.count_if(F.col("role") == r).alias(f"n_{r.lower()}") for r, _ in quota],
        F.count("*").alias("size"),
        (F.count("*") - F.count_distinct("source_id")).alias("repeats"),
        F.coalesce(F.sum("price"), F.lit(0)).cast("bigint").alias("spend"),
        F.min("price").alias("min_price"),
    )
    ok = F.lit(True)
    for r, n in quota:
        ok = ok & (F.col(f"n_{r.lower()}") == n)
    ok = ok & (F.col("size") == size) & (F.col("repeats") == 0) & (F.col("spend") <= budget) & F.coalesce(F.col("min_price") >= 1, F.lit(False))
    return agg.withColumn("valid", ok)


def audit_lineups(lineups: DataFrame, rosters: DataFrame) -> DataFrame:
    """Shape, captain and squad membership of every line-up's latest submission."""
    known = rosters.dropna(subset=list(SQUAD)).groupBy(F.struct(*SQUAD).alias("squad")).agg(F.collect_set("source_id").alias("owned"))
    rows = submitted_lineups(lineups).join(known, "squad", "left")

    def n(which: Callable[[Column], Column]) -> Column:
        return F.size(F.filter("players", which)).cast("bigint")

    ids = F.filter(F.transform("players", lambda p: p["source_id"]), lambda i: i.isNotNull())
    agg = rows.select(
        "squad.*",
        "matchday",
        n(_starts).alias("starters"),
        n(lambda p: ~_starts(p)).alias("bench"),
        n(lambda p: p["is_captain"]).alias("captains"),
        n(lambda p: ~F.coalesce(F.array_contains("owned", p["source_id"]), F.lit(False))).alias("outside"),
        (F.size("players") - F.size(F.array_distinct(ids))).cast("bigint").alias("repeats"),
        F.sort_array(F.transform(F.filter("players", lambda p: ~_starts(p)), lambda p: p["bench_order"])).alias("_orders"),
    )
    valid = (
        (F.col("starters") == 11)
        & (F.col("bench") == 7)
        & (F.col("_orders") == F.array(*[F.lit(i) for i in range(1, 8)]))
        & (F.col("captains") == 1)
        & (F.col("outside") == 0)
        & (F.col("repeats") == 0)
    )
    return agg.select(*LINEUP, "starters", "bench", "captains", "outside", "repeats", valid.alias("valid"))


def bench_usage(lineups: DataFrame, max_changes: int = 5, eleven: int = 11) -> DataFrame:
    """Substitutions and their limits per squad, from :func:`fielded_lineups`."""
    return lineups.groupBy(*SQUAD).agg(
        F.count_if(F.col("fielded") > 0).alias("matchdays"),
        F.sum("came_in").alias("subs"),
        F.count_if((F.col("came_in") == max_changes) & (F.col("unreplaced") > 0)).alias("capped"),
        F.count_if((F.col("fielded") > 0) & (F.col("played") < eleven)).alias("short"),
    ).where("matchdays > 0")


def captain_popularity(lineup_rows: DataFrame, top: int = 3) -> DataFrame:
    md = ("league", "season", "matchday")
    lineups_n = lineup_rows.groupBy(*md).agg(F.count_distinct("manager").alias("lineups"))
    picks = lineup_rows.where(F.col("is_captain")).groupBy(*md, "source_id").agg(F.count_distinct("manager").alias("picks"))
    w = Window.partitionBy(*md).orderBy(F.desc("picks"))
    ranked = picks.withColumn("rank", F.dense_rank().over(w)).where(F.col("rank") <= top)
    return ranked.join(lineups_n, list(md)).select(
        *md, "source_id", "picks", (F.col("picks") / F.col("lineups")).alias("share"), F.col("rank").cast("int")
    )


def player_ownership(rosters: DataFrame) -> DataFrame:
    ls = ("league", "season")
    managers = rosters.groupBy(*ls).agg(F.count_distinct("manager").alias("managers"))
    own = rosters.groupBy(*ls, "source_id").agg(F.count_distinct("manager").alias("owners"), F.avg("price").alias("mean_price"))
    return own.join(managers, list(ls)).select(
        *ls, "source_id", "owners", (F.col("owners") / F.col("managers")).alias("share"), "mean_price"
    )


def distinct_players(lineups: DataFrame, rsd: float = 0.01) -> DataFrame:
    return lineups.groupBy("league", "season").agg(
        F.approx_count_distinct("source_id", rsd).alias("players"), F.count_distinct("manager").alias("managers")
    )
