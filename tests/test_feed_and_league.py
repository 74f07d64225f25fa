"""Rating-feed and league jobs against reference SQL on small and odd tables."""

import pytest

from pitchlake.plans import league, matchday
from pitchlake.plans import league_sql as LS
from pitchlake.plans import matchday_sql as MS
from tests.helpers import assert_same, data_dir, duck

CASES = [
    ("matchday_fact", matchday.matchday_fact, MS.MATCHDAY_FACT_SQL),
    ("matchday_rollup", matchday.matchday_rollup, MS.MATCHDAY_ROLLUP_SQL),
    ("team_matchday_summary", matchday.team_matchday_summary, MS.TEAM_MATCHDAY_SUMMARY_SQL),
    ("player_matchday_scores", matchday.player_matchday_scores, MS.PLAYER_MATCHDAY_SCORES_SQL),
    ("rating_correction_audit", matchday.rating_correction_audit, MS.RATING_CORRECTION_AUDIT_SQL),
    ("column_availability", matchday.column_availability, MS.COLUMN_AVAILABILITY_SQL),
    ("gate_unique", matchday.gate_unique_feed, MS.GATE_UNIQUE_SQL),
    ("player_form_rolling", matchday.player_form_rolling, MS.PLAYER_FORM_ROLLING_SQL),
    ("effective_lineups", league.effective_lineups, LS.EFFECTIVE_LINEUPS_SQL),
    ("audit_rosters", league.audit_rosters, LS.AUDIT_ROSTERS_SQL),
    ("audit_lineups", league.audit_lineups, LS.AUDIT_LINEUPS_SQL),
    ("captain_popularity", league.captain_popularity, LS.CAPTAIN_POPULARITY_SQL),
    ("player_ownership", league.player_ownership, LS.PLAYER_OWNERSHIP_SQL),
    ("home_bonus", league.home_bonus, LS.HOME_BONUS_SQL),
    ("apply_substitutions", league.apply_substitutions, LS.APPLY_SUBSTITUTIONS_SQL),
    ("captain_modifier", league.captain_modifier, LS.CAPTAIN_MODIFIER_SQL),
    ("defence_modifier", league.defence_modifier, LS.DEFENCE_MODIFIER_SQL),
    ("fair_play_bonus", league.fair_play_bonus, LS.FAIR_PLAY_BONUS_SQL),
    ("midfield_modifier", league.midfield_modifier, LS.MIDFIELD_MODIFIER_SQL),
    ("bench_usage", league.bench_usage, LS.BENCH_USAGE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


def test_rating_distribution_histogram(spark):
    root = data_dir("odd")
    df = matchday.rating_distribution(spark, root)
    assert_same(df.drop("histogram"), duck(root), MS.RATING_DISTRIBUTION_SQL)
    for r in df.select("n", "histogram").collect():
        assert sum(r["histogram"].values()) == r["n"]


def test_quantiles_within_rank_error(spark):
    root = data_dir("sf0.001")
    got = {(r["role"], r["season"]): r for r in matchday.rating_quantiles_approx(spark, root).collect()}
    con = duck(root)
    exact = con.sql(
        f"WITH {MS.MATCHDAY_FACT_CTE} SELECT upper(trim(role)) AS role, season, list_sort(list(rating)) AS r "
        "FROM fact WHERE rating IS NOT NULL GROUP BY 1, 2"
    ).fetchall()
    import math

    for role, season, ratings in exact:
        row = got[(role, season)]
        n = len(ratings)
        assert row["n"] == n
        for p, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90")):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(ratings) if v == row[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_players_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {(r["league"], r["season"]): r for r in league.distinct_players_approx(spark, root).collect()}
    for lg, season, players, managers in duck(root).sql(LS.DISTINCT_PLAYERS_EXACT_SQL).fetchall():
        r = got[(lg, season)]
        assert abs(r["players"] - players) <= 0.05 * players
        assert r["managers"] == managers
