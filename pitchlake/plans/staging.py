"""Staging jobs: from raw sheet rows to typed, validated records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators import staging as S
from pitchlake.session import new_run_root, written_table
from pitchlake.sources.store import TableStore
from pitchlake.sources.tables import read_table
from pitchlake.sources.workbooks import list_workbooks, scan_workbooks

CURRENT_SEASON = "2025-26"


def quotes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_rows")


def stats(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stat_rows")


def staged_anchor(spark: SparkSession, root: str, latest_only: bool = True) -> DataFrame:
    return S.stage_anchor(quotes(spark, root), latest_only)


def staged_history(spark: SparkSession, root: str) -> DataFrame:
    return S.stage_history(stats(spark, root))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per competition, the newest dated price-list folder holding the expected file."""
    return S.latest_snapshot(quotes(spark, root)).select("competition", "snapshot", "path")


def scan_seasons(spark: SparkSession, root: str) -> DataFrame:
    """Sheet rows of every season folder, tagged with the season; unreadable files skip."""
    return S.scan_seasons(stats(spark, root)).select("path", "competition", "season", "row_no", "cells")


def data_rows(spark: SparkSession, root: str) -> DataFrame:
    """Data rows (no title, header or blank rows) of both workbook kinds, with their width."""
    both = quotes(spark, root).unionByName(stats(spark, root))
    return S.data_rows(both).select("path", "row_no", F.size("cells").alias("width"))


def map_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Price-list data rows bound to fields by cell position."""
    mapped = S.map_by_position(S.data_rows(quotes(spark, root)))
    return mapped.select("path", "row_no", *S.ANCHOR_POSITIONS)


def map_by_header(spark: SparkSession, root: str) -> DataFrame:
    """Per history file, the position of each known header."""
    return S.header_positions(stats(spark, root))


def coerce_or_null(spark: SparkSession, root: str) -> DataFrame:
    """Typed price-list fields (NULL when empty, zero or unparsable)."""
    typed = S.coerce_or_null(S.map_by_position(S.data_rows(quotes(spark, root))))
    return typed.select("path", "row_no", "source_id", "role", "name", "team", "price_current", "price_initial", "market_value")


def _typed_history(spark: SparkSession, root: str) -> DataFrame:
    st = stats(spark, root)
    return S.coerce_or_default(S.scan_seasons(st), S.header_positions(st))


HISTORY_TYPED = (
    "path", "row_no", "season", "source_id", "name", "team", "rated_apps", "mean_rating", "source_score",
    "goals", "goals_conceded", "pens_saved", "pens_scored", "pens_missed", "assists", "yellow_cards",
    "red_cards", "own_goals",
)


def coerce_or_default(spark: SparkSession, root: str) -> DataFrame:
    """Typed history fields (0 or 6.0 when missing or unparsable)."""
    return _typed_history(spark, root).select(*HISTORY_TYPED)


def require_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every typed row with whether it carries the required fields."""
    anchor = S.coerce_or_null(S.map_by_position(S.data_rows(quotes(spark, root))))
    a = anchor.select(F.lit("anchor").alias("source"), "path", "row_no", S.anchor_kept(anchor).alias("kept"))
    h = _typed_history(spark, root).select(F.lit("history").alias("source"), "path", "row_no", S.history_kept().alias("kept"))
    return a.unionByName(h)


def validate_anchor(spark: SparkSession, root: str) -> DataFrame:
    """Kept rows of the latest price lists, split into valid and rejected with reasons."""
    return staged_anchor(spark, root).select("path", "row_no", "valid", "errors")


def validate_history(spark: SparkSession, root: str) -> DataFrame:
    """Kept history rows split into valid and rejected with reasons.

    The rejected rows are also stored in quarantine, away from the raw tables."""
    staged = staged_history(spark, root).select("path", "row_no", "season", "source_id", "name", "team", "valid", "errors")
    TableStore(spark, new_run_root(spark, "validate_history")).commit(staged.where(~F.col("valid")), "quarantine_history")
    return staged


def stage_counts(spark: SparkSession, root: str, season: str = CURRENT_SEASON) -> DataFrame:
    """Staged rows per (source, season) and per source in total."""
    st = stats(spark, root)
    h_typed = S.coerce_or_default(S.scan_seasons(st), S.header_positions(st))
    h = h_typed.where(S.history_kept()).select(F.lit("history").alias("source"), "season")
    a_typed = S.coerce_or_null(S.map_by_position(S.data_rows(S.latest_quote_rows(quotes(spark, root)))))
    a = a_typed.where(S.anchor_kept(a_typed)).select(F.lit("anchor").alias("source"), F.lit(season).alias("season"))
    return (
        h.unionByName(a)
        .rollup("source", "season")
        .agg(F.count("*").alias("rows"), F.grouping_id().alias("_g"))
        .where(F.col("_g") < 3)
        .select("source", "season", "rows")
    )


def raw_status(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw file: kind, folder label, sheet rows, readability and expected name."""
    both = quotes(spark, root).select("path", "row_no", "error").unionByName(stats(spark, root).select("path", "row_no", "error"))
    per = both.groupBy("path").agg(F.count("row_no").alias("rows"), F.count("error").alias("_errors"))
    parts = S.with_path_parts(per)
    expected = F.when(F.col("kind") == "quotes", F.col("file") == S.QUOTE_FILE).when(F.col("kind") == "stats", F.col("file") == S.STATS_FILE).otherwise(F.lit(False))
    return parts.select(
        "path", "kind", "competition", "label", "file", "rows", (F.col("_errors") == 0).alias("readable"), expected.alias("is_expected")
    )


def needed_workbooks(files: DataFrame) -> DataFrame:
    """Files listed by ``path`` with kind, competition, label and whether a build needs them (``chosen``).

    Builds need the newest price list of each competition and every season's statistics."""
    listed = S.with_path_parts(files)
    newest = S.latest_snapshot(files.where("path LIKE 'quotes/%'")).select("path", F.lit(True).alias("newest"))
    season = (F.col("kind") == "stats") & S.is_season_file(F.col("label"), F.col("file"))
    return listed.join(newest, "path", "left").withColumn("chosen", F.coalesce("newest", season, F.lit(False))).drop("newest")


def workbook_stage(spark: SparkSession, folder: str) -> DataFrame:
    """What a folder of workbooks holds: every file, and for those that a build needs the records kept in them.

    Other files are listed but never opened, so damage in them does not matter."""
    files = written_table(needed_workbooks(list_workbooks(spark, folder)), "workbooks")
    rows = written_table(scan_workbooks(spark, folder, chosen=files.where("chosen")), "sheet-rows")
    anchor = S.stage_anchor(rows.where("path LIKE 'quotes/%'"), latest_only=False)
    history = S.stage_history(rows.where("path LIKE 'stats/%'"))
    kept = anchor.select("path").unionByName(history.select("path")).groupBy("path").agg(F.count("*").alias("n"))
    broken = rows.where("error IS NOT NULL").select("path", F.lit(True).alias("broken")).distinct()
    joined = files.join(kept, "path", "left").join(broken, "path", "left")
    return joined.select(
        "path",
        "kind",
        "competition",
        "label",
        "chosen",
        F.when(F.col("chosen"), F.col("broken").isNull()).alias("readable"),
        F.when(F.col("chosen"), F.coalesce("n", F.lit(0))).cast("long").alias("staged"),
    )
