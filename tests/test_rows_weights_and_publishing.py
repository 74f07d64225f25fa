"""Hand-worked cases for required fields, cell binding, score weights, publishing and the two models."""

import uuid

import pytest
from pyspark.sql import functions as F
from pitchlake.operators import matchday as MD
from pitchlake.plans import builds, staging
from pitchlake.session import checkpoint_root
from pitchlake.sources.store import TableStore
from tests.helpers import data_dir

ROWS = "path string, row_no int, cells array<struct<text:string,is_number:boolean>>, error string"


def _cells(*values):
    return [(None if v is None else str(v), isinstance(v, (int, float))) for v in values]


@pytest.fixture(scope="module")
def sheets(spark, tmp_path_factory):
    """Made-up price and history sheets."""
    root = str(tmp_path_factory.mktemp("sheets"))
    path = "quotes/seria/20250901/quotazioni.xlsx"
    prices = [
        _cells(7, "A", "A", "Rossi", "Lupi", 15, 12, 3, 0, 0, 0, 40),
        _cells(8, " d ", "D", "Bianchi", "Lupi", 5, 4, 1, 0, 0, 0, None),
        _cells(9, "X", "X", "Verdi", "Lupi", 5, 4, 1, 0, 0, 0, 1),  # no such role
        _cells(10, "C", "C", "  ", "Lupi", 5, 4, 1, 0, 0, 0, 1),  # blank name
        _cells(11, "C", "C", "Neri", "Orsi", "n/d", 4, 1, 0, 0, 0, 1),  # unreadable price
        _cells(12, "C", "C", "Gialli", "Orsi", 5, 4),  # narrow row
    ]
    spark.createDataFrame([(path, i, c, None) for i, c in enumerate(prices, 3)], ROWS).write.parquet(f"{root}/quote_rows.parquet")
    path = "stats/seria/2024-25/stats.xlsx"
    seasons = [_cells("Statistics"), _cells("Id", " nome", "SQUADRA", "Pv"), _cells(7, "Rossi", "Lupi", 30), _cells(8, " ", "Lupi", 3), _cells(9, "Verdi", None, 3)]
    spark.createDataFrame([(path, i, c, None) for i, c in enumerate(seasons, 1)], ROWS).write.parquet(f"{root}/stat_rows.parquet")
    return root


def test_rows_without_required_fields_are_not_kept(spark, sheets):
    kept = {(r.source, r.row_no): r.kept for r in staging.require_fields(spark, sheets).collect()}
    assert kept == {
        ("anchor", 3): True, ("anchor", 4): True, ("anchor", 5): False, ("anchor", 6): False, ("anchor", 7): False,
        ("history", 3): True, ("history", 4): False, ("history", 5): False,
    }


def test_cells_bind_by_position(spark, sheets):
    rows = {r.row_no: r for r in staging.map_by_position(spark, sheets).collect()}
    assert sorted(rows) == [3, 4, 5, 6, 7]
    first = rows[3]
    assert [tuple(first[c]) for c in ("id", "role", "name", "team", "price_current", "price_initial", "market_value")] == [
        ("7", True), ("A", False), ("Rossi", False), ("Lupi", False), ("15", True), ("12", True), ("40", True),
    ]
    assert rows[7].price_current.text == "n/d" and rows[4].role.text == " d " and rows[4].market_value.text is None


def test_weights_of_a_fixed_rule_are_recovered(spark):
    rule = dict(zip(MD.SCORE_FEATURES, (3.0, 1.0, -2.0, 2.5, -3.0, 3.0, -1.0, -0.5, -1.0, 1.0)))
    base = spark.range(400).select(
        *[(F.abs(F.xxhash64("id", F.lit(f))) % (2 if f in ("booked", "sent_off", "clean_sheet") else 4)).cast("int").alias(f) for f in rule]
    )
    flags = {f: F.col(f) == 1 for f in ("booked", "sent_off", "clean_sheet")}
    points = sum((F.col(f) * w for f, w in rule.items()), F.lit(6.0))
    fact = base.select("*", F.lit(6.0).alias("rating"), points.alias("score")).withColumns(flags)
    unrated = fact.limit(5).withColumn("score", F.lit(None).cast("double"))
    got = {r.feature: (r.weight, r.rows) for r in MD.infer_score_weights(fact.unionByName(unrated)).collect()}
    assert {f: n for f, (_, n) in got.items()} == dict.fromkeys(rule, 400)
    assert {f: w for f, (w, _) in got.items()} == pytest.approx(rule)


def test_tables_are_published_only_when_all_gates_pass(spark):
    root, store = data_dir("sf0.001"), TableStore(spark, f"{checkpoint_root(spark)}/test-publish-{uuid.uuid4().hex[:8]}")

    def published(**limits):
        report = {r.gate: r for r in builds.publish_if_valid(spark, root, store=store, **limits).collect()}
        assert len(report) == 5
        return report["published"]

    refused = published(lo=10**6, hi=10**7)
    assert (refused.passed, refused.observed) == (False, 0) and store.read("dim_player_season") is None
    accepted = published(lo=1, hi=10**6)
    stored = store.latest_path("dim_player_season")
    assert accepted.passed and accepted.observed == store.read("dim_player_season").count() > 0
    assert not published(lo=10**6, hi=10**7).passed and store.latest_path("dim_player_season") == stored


def _errors(rows, predicted, actual, mean):
    return rows.agg(F.avg(F.abs(F.col(predicted) - F.col(actual))), F.avg(F.abs(F.lit(mean) - F.col(actual)))).first()
