"""Managers' and career jobs against reference SQL and brute-force versions."""

from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from pitchlake.operators.squads import expected_bonus
from pitchlake.plans import league, matchday


def test_best_lineup_equals_all_elevens(spark):
    """Every way to pick players by role, tried out on made-up squads."""
    from pyspark.sql import functions as F

    from pitchlake.operators.squads import best_possible_lineups

    rng = np.random.default_rng(5)
    roles = {1: "PDDDDCCCCAAA", 2: "PPDDDDDCCCCCAA", 3: "PDDCCCCCAAA"}  # the third has too few defenders
    squad = [(m, 10 * m * 10 + i, r, float(rng.integers(8, 20)) / 2) for m, rs in roles.items() for i, r in enumerate(rs)]
    rosters = spark.createDataFrame([(1, "s", m, p, r) for m, p, r, _ in squad] * 2, "league long, season string, manager long, source_id long, role string")
    fact = spark.createDataFrame([("s", 1, p, x) for _, p, _, x in squad], "season string, matchday int, source_id long, rating double")
    scores = spark.createDataFrame([(1, "s", 1, m, 50.0) for m in roles], "league long, season string, matchday int, manager long, player_points double")
    got = {r.manager: r.best_total for r in best_possible_lineups(scores, rosters, fact, F.col("rating")).collect()}
    for m in roles:
        own, best = [(r, x) for k, _, r, x in squad if k == m], None
        for eleven in combinations(own, 11):
            n = defaultdict(int)
            for r, _ in eleven:
                n[r] += 1
            if n["P"] == 1 and 3 <= n["D"] <= 5 and 3 <= n["C"] <= 5 and 1 <= n["A"] <= 3:
                best = max(best or 0.0, sum(x for _, x in eleven))
        assert got[m] == best


def test_a_player_with_several_roles_plays_where_they_are_worth_most(spark):
    """Made-up squads with players listed under two or three roles, against every choice of role."""
    from pyspark.sql import functions as F

    from pitchlake.operators.squads import best_possible_lineups

    rng = np.random.default_rng(11)
    squads_by_manager = {
        1: ["P", "D", "D", "DC", "DC", "C", "C", "CA", "A", "D", "PDA", "C", "A"],
        2: ["P", "D", "D", "CD", "C", "C", "C", "AC", "A", "D", "D"],
        3: ["D", "D", "D", "DC", "C", "C", "C", "CA", "A", "A", "D"],  # nobody keeps goal
    }
    squad = [(m, 100 * m + i, r, float(rng.integers(8, 20)) / 2) for m, rs in squads_by_manager.items() for i, r in enumerate(rs)]
    rosters = spark.createDataFrame([(1, "s", m, p, r) for m, p, rs, _ in squad for r in rs], "league long, season string, manager long, source_id long, role string")
    fact = spark.createDataFrame([("s", 1, p, x) for _, p, _, x in squad], "season string, matchday int, source_id long, rating double")
    scores = spark.createDataFrame([(1, "s", 1, m, 50.0) for m in squads_by_manager], "league long, season string, matchday int, manager long, player_points double")
    got = {r.manager: r.best_total for r in best_possible_lineups(scores, rosters, fact, F.col("rating")).collect()}
    for m in squads_by_manager:
        own, best = [(rs, x) for k, _, rs, x in squad if k == m], None
        for roles in product(*(rs for rs, _ in own)):
            by_role = {r: sorted((x for q, (_, x) in zip(roles, own) if q == r), reverse=True) for r in "PDCA"}
            for d, c, a in product((3, 4, 5), (3, 4, 5), (1, 2, 3)):
                picked = by_role["P"][:1] + by_role["D"][:d] + by_role["C"][:c] + by_role["A"][:a]
                if d + c + a == 10 and len(picked) == 11:
                    best = max(best or 0.0, sum(picked))
        assert got[m] == best


def test_expected_bonus_equals_all_draws():
    ratings = [np.array(r) for r in ([6.0, 7.0, 7.0], [5.5, 6.5], [8.0], [6.0, 6.5, 7.5, 7.5])]
    means = [sum(draw) / 4 for draw in product(*ratings)]
    want = np.mean([0.5 * np.ceil((m - 6) / 0.25) if m > 6 else 0.0 for m in means])
    assert expected_bonus(ratings) == pytest.approx(want)
