"""Fixture results and standings against a brute-force composition.

The parts of every side (player points, modifiers, home bonus) come from the
reference SQL of each component; totals, goals, results and the cumulative
table are then worked out row by row in plain Python and compared with the
single-pass Spark job."""

from collections import defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from pitchlake.functions.scoring import round3
from pitchlake.operators import league as L
from pitchlake.plans import league
from pitchlake.plans import league_sql as LS
from pitchlake.plans import matchday_sql as MS
from tests.helpers import data_dir, duck


def _by_lineup(con, sql, value):
    return {tuple(r[:4]): r[4] for r in con.sql(f"SELECT league, season, matchday, manager, {value} FROM ({sql})").fetchall()}


def _goals(total, opp):
    g = 0 if total < 66 else 1 + int((total - 66) // 6)
    return max(g, 1) if total > 60 and opp < 60 else g


def brute_force_results(root):
    con = duck(root)
    points = {tuple(r[:3]): (None if r[3] is None else float(r[3])) for r in con.sql(
        f"SELECT source_id, season, matchday, points FROM ({MS.PLAYER_MATCHDAY_SCORES_SQL})").fetchall()}
    player_points, subs = defaultdict(float), defaultdict(int)
    for lg, season, md, manager, sid, came_in in con.sql(
            f"SELECT league, season, matchday, manager, source_id, came_in FROM ({LS.APPLY_SUBSTITUTIONS_SQL})").fetchall():
        key = (lg, season, md, manager)
        player_points[key] += points.get((sid, season, md)) or 0.0
        subs[key] += int(bool(came_in))
    defence = _by_lineup(con, LS.DEFENCE_MODIFIER_SQL, "modifier")
    captain = _by_lineup(con, LS.CAPTAIN_MODIFIER_SQL, "modifier")
    fair = _by_lineup(con, LS.FAIR_PLAY_BONUS_SQL, "bonus")
    home = _by_lineup(con, LS.HOME_BONUS_SQL, "bonus")
    mid = {}
    for lg, season, md, h, a, hm, am in con.sql(
            f"SELECT league, season, matchday, home, away, home_mod, away_mod FROM ({LS.MIDFIELD_MODIFIER_SQL})").fetchall():
        mid[(lg, season, md, h)] = (a, True, hm)
        mid[(lg, season, md, a)] = (h, False, am)
    side = {}
    for key, (opp, is_home, m) in mid.items():
        has = key in player_points
        parts = (player_points[key] if has else 0.0, defence.get(key, 0.0), captain.get(key, 0.0), fair.get(key, 0.0), m, home[key])
        side[key] = (opp, is_home, has, sum(float(x) for x in parts) if has else 0.0)
    out = {}
    for key, (opp, is_home, has, total) in side.items():
        okey = key[:3] + (opp,)
        goals, against = _goals(total, side[okey][3]), _goals(side[okey][3], total)
        result = "W" if goals > against else "D" if goals == against else "L"
        out[key] = (opp, is_home, has, round(total, 6), subs[key], goals, against, result)
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_results_match_brute_force(spark, folder):
    root = data_dir(folder)
    want = brute_force_results(root)
    rows = league.league_matchday_results(spark, root).collect()
    got = {
        (r.league, r.season, r.matchday, r.manager): (
            r.opponent, r.is_home, r.has_lineup, round(r.total, 6), r.substitutions, r.goals, r.goals_against, r.result)
        for r in rows
    }
    assert len(rows) == len(got) == len(want)
    bad = [(k, got[k], want[k]) for k in want if got.get(k) != want[k]]
    assert not bad, f"{len(bad)} sides differ, first: {bad[:3]}"
    assert all(r.points == {"W": 3, "D": 1, "L": 0}[r.result] for r in rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_standings_accumulate_results(spark, folder):
    root = data_dir(folder)
    results = sorted(league.league_matchday_results(spark, root).collect(), key=lambda r: r.matchday)
    running, want = defaultdict(lambda: [0, 0, 0, 0, 0, 0, 0, 0.0]), {}
    for r in results:
        key = (r.league, r.season, r.manager)
        t = running[key]
        t[0] += 1
        t[1 + "WDL".index(r.result)] += 1
        t[4] += r.goals
        t[5] += r.goals_against
        t[6] += r.points
        t[7] += r.total
        want[(r.league, r.season, r.matchday, r.manager)] = tuple(t[:7]) + (round(t[7], 6),)
    table = league.league_standings(spark, root).collect()
    got = {
        (r.league, r.season, r.matchday, r.manager): (
            r.played, r.wins, r.draws, r.losses, r.goals_for, r.goals_against, r.points, round(r.total_points, 6))
        for r in table
    }
    assert got == want
    by_day = defaultdict(list)
    for r in table:
        by_day[(r.league, r.season, r.matchday)].append(r)
    for day in by_day.values():
        ranked = sorted(day, key=lambda r: r.position)
        assert [r.position for r in ranked] == list(range(1, len(day) + 1))
        keys = [(-r.points, -(r.goals_for - r.goals_against), -r.goals_for, -r.total_points, r.manager) for r in ranked]
        assert keys == sorted(keys)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_substitutions_on_counted_lineups_match_raw_submissions(spark, folder):
    from pitchlake.operators import league as L
    from pitchlake.operators import matchday as MD
    from pitchlake.sources.tables import read_table

    root = data_dir(folder)
    raw = read_table(spark, root, "lineups")
    fact = MD.matchday_fact(read_table(spark, root, "match_ratings"))
    a = L.apply_substitutions(L.effective_lineups(raw), fact)
    b = L.fielded_players(raw, fact)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_points_of_several_rule_sets_are_plain_columns(spark):
    """One made-up line-up of one player; points of each rule set are worked out without going over an array of them."""
    lineup = "league bigint, season string, matchday int, manager bigint, source_id bigint, role string, bench_order int, is_captain boolean, submitted_at timestamp"
    lineups = spark.createDataFrame([(1, "2025-26", 1, 7, 5, "A", None, True, datetime(2025, 8, 30))], lineup)
    feed = "source_id bigint, season string, matchday int, rating double, goals int, booked boolean, sent_off boolean"
    fact = spark.createDataFrame([(5, "2025-26", 1, 6.5, 2, False, False)], feed)
    points = {"plain": F.col("rating"), "goals": round3(F.col("rating") + 3.0 * F.col("goals"))}
    scores = L.lineup_scores(lineups, fact, points)
    assert {r.rule_set: r.player_points for r in scores.collect()} == {"plain": 6.5, "goals": 12.5}


def test_lineups_without_a_season_score_nothing(spark):
    """Made-up line-ups of one player, one of them without a season, and deliveries of other seasons and of none."""
    lineup = "league bigint, season string, matchday int, manager bigint, source_id bigint, role string, bench_order int, is_captain boolean, submitted_at timestamp"
    lineups = spark.createDataFrame([(1, s, 1, 7, 5, "A", None, False, datetime(2025, 8, 30)) for s in ("2025-26", None)], lineup)
    feed = "source_id bigint, season string, matchday int, rating double, booked boolean, sent_off boolean"
    fact = spark.createDataFrame([(5, s, 1, r, False, False) for s, r in (("2025-26", 6.5), ("2019-20", 8.0), (None, 9.0))], feed)
    for some, want in ((lineups, {"2025-26": 6.5, None: 0.0}), (lineups.where("season IS NULL"), {None: 0.0})):
        assert {r.season: r.player_points for r in L.lineup_scores(some, fact, F.col("rating")).collect()} == want


def test_a_players_matchdays_are_listed_in_order(spark):
    """Made-up ratings delivered from the last matchday to the first."""
    fact = spark.createDataFrame([(5, "2025-26", day, day / 2) for day in range(38, 0, -1)], "source_id bigint, season string, matchday int, rating double")
    (player,) = L.player_seasons(fact, "rating").select(F.map_keys("days.rating").alias("days"), F.map_values("days.rating").alias("ratings")).collect()
    assert player.days == [*range(1, 39)] and player.ratings == [day / 2 for day in player.days]


def test_points_without_a_rating_still_count(spark):
    """Made-up line-up of two starters nobody can replace: one has points but no rating, the other has neither."""
    lineup = "league bigint, season string, matchday int, manager bigint, source_id bigint, role string, bench_order int, is_captain boolean, submitted_at timestamp"
    lineups = spark.createDataFrame([(1, "2025-26", 1, 7, p, "A", None, False, datetime(2025, 8, 30)) for p in (5, 6)], lineup)
    feed = "source_id bigint, season string, matchday int, rating double, bonus double, booked boolean, sent_off boolean"
    fact = spark.createDataFrame([(5, "2025-26", 1, None, 1.5, True, False), (6, "2025-26", 1, None, None, False, False)], feed)
    (score,) = L.lineup_scores(lineups, fact, F.col("bonus")).collect()
    assert (score.player_points, score.has_lineup, score.captain_mod) == (1.5, True, 0.0)


def test_form_shuffles_results_once(spark):
    """Made-up results: two fixtures on one matchday, a matchday left out, and sides without a manager."""
    rows = [(7, 1, 3, 70.0), (7, 1, 1, 66.0), (7, 2, 0, 50.0), (7, 4, 3, 80.0), (None, 1, 1, 60.0), (None, 2, 3, 72.0)]
    results = spark.createDataFrame([(1, "2025-26", day, m, p, t) for m, day, p, t in rows], "league bigint, season string, matchday int, manager bigint, points int, total double")
    form = L.manager_form(results, 2)
    assert {(r.manager, r.matchday): (r.window_n, r.form_points, r.form_total) for r in form.collect()} == {
        (7, 1): (1, 4, 136.0), (7, 2): (2, 4, 186.0), (7, 4): (2, 3, 130.0), (None, 1): (1, 1, 60.0), (None, 2): (2, 4, 132.0)
    }
    assert _plan(L.manager_form(results, 2)).count("Exchange") == 1
