"""Scoring jobs against reference SQL, and the known answers of the scoring rule."""

import pytest
from pyspark.sql import functions as F

from pitchlake.functions.scoring import STANDARD_WEIGHTS, round3, season_score
from pitchlake.plans import scoring
from pitchlake.plans import scoring_sql as SQ
from tests.helpers import assert_same, data_dir, duck

CASES = [
    ("score_with_rules", scoring.score_with_rules, SQ.SCORE_WITH_RULES_SQL),
    ("score_standard", scoring.score_standard, SQ.SCORE_STANDARD_SQL),
    ("score_tiered_assists", scoring.score_tiered_assists, SQ.SCORE_TIERED_ASSISTS_SQL),
    ("reconcile_scores", scoring.reconcile_scores, SQ.RECONCILE_SCORES_SQL),
    ("top_players_by_rule_set", scoring.top_players_by_rule_set, SQ.TOP_PLAYERS_BY_RULE_SET_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck(root), sql)


FACT = (
    "rated_apps int, mean_rating double, goals int, assists int, assists_soft int, assists_classic int, assists_gold int, "
    "yellow_cards int, red_cards int, own_goals int, pens_scored int, pens_missed int, pens_saved int, "
    "goals_conceded int, clean_sheets int"
)


@pytest.mark.parametrize(
    "row,expected",
    [
        ((1, 6.0, 1, 0, None, None, None, 0, 0, 0, 0, 0, 0, 0, None), 9.0),
        ((1, 6.5, 0, 0, None, None, None, 1, 0, 0, 0, 0, 0, 0, None), 6.0),
        ((1, 7.0, 2, 1, None, None, None, 1, 0, 0, 0, 0, 0, 0, None), 13.5),
        ((0, 6.0, 5, 0, None, None, None, 0, 0, 0, 0, 0, 0, 0, None), 6.0),
        ((32, 5.01, 0, 0, None, None, None, 0, 0, None, 0, None, 0, 10, None), 4.697),
    ],
)
def test_known_scores(spark, row, expected):
    df = spark.createDataFrame([row], FACT)
    assert df.select(season_score(STANDARD_WEIGHTS)).first()[0] == expected


def test_round3_matches_python_round(spark):
    values = [i / 8000 + k for i in range(-2000, 2000) for k in (0, 4, -3)]
    values += [m / 100 + k / apps for m in range(300, 900, 7) for apps in range(1, 39) for k in range(-30, 31, 3)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round3(F.col("x"))).collect()]
    assert got == [round(v, 3) for v in values]
