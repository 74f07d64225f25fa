"""Staging: sheet rows to typed, validated records.

Raw workbooks arrive as one row per sheet row, ``(path, row_no, cells, error)``.
Price lists live at ``quotes/<competition>/<YYYYMMDD>/quotazioni.xlsx`` and bind
cells by position; season statistics live at
``stats/<competition>/<season>/stats.xlsx`` and bind cells by header name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.functions import cells as C

QUOTE_FILE = "quotazioni.xlsx"
STATS_FILE = "stats.xlsx"
ROLES = ("P", "D", "C", "A")

# Price-list cell positions (0-based) of the fields we keep.
ANCHOR_POSITIONS = {
    "id": 0,
    "role": 1,
    "name": 3,
    "team": 4,
    "price_current": 5,
    "price_initial": 6,
    "market_value": 11,
}

# Season-statistics headers (trimmed, lower-cased) and the field each one feeds.
HISTORY_HEADERS = {
    "id": "id",
    "nome": "name",
    "squadra": "team",
    "pv": "rated_apps",
    "mv": "mean_rating",
    "fm": "source_score",
    "gf": "goals",
    "gs": "goals_conceded",
    "rp": "pens_saved",
    "r+": "pens_scored",
    "r-": "pens_missed",
    "ass": "assists",
    "amm": "yellow_cards",
    "esp": "red_cards",
    "au": "own_goals",
}

HISTORY_INT_FIELDS = (
    "rated_apps",
    "goals",
    "goals_conceded",
    "pens_saved",
    "pens_scored",
    "pens_missed",
    "assists",
    "yellow_cards",
    "red_cards",
    "own_goals",
)

# Range checks of history rows, in reporting order.
HISTORY_NON_NEGATIVE = (
    "rated_apps",
    "goals",
    "goals_conceded",
    "pens_saved",
    "pens_scored",
    "assists",
    "yellow_cards",
    "red_cards",
)


def with_path_parts(df: DataFrame, path: str = "path") -> DataFrame:
    """Adds kind, competition, label and file from ``<kind>/<competition>/<label>/<file>``."""
    parts = F.split(F.col(path), "/")
    return df.withColumns(
        {
            "kind": F.get(parts, 0),
            "competition": F.get(parts, 1),
            "label": F.get(parts, 2),
            "file": F.element_at(parts, -1),
        }
    )


def data_rows(rows: DataFrame, first_row: int = 3) -> DataFrame:
    """Rows from ``first_row`` on with at least one non-blank cell; unreadable rows drop."""
    return rows.where(
        (F.col("row_no") >= first_row)
        & F.col("cells").isNotNull()
        & F.exists("cells", lambda c: ~C.is_blank_cell(c))
    )


# ---------------------------------------------------------------- price lists


def qualifying_quote_rows(quote_rows: DataFrame, expected_file: str = QUOTE_FILE) -> DataFrame:
    """Rows of the expected file in all-digit snapshot folders, with competition and snapshot."""
    return (
        with_path_parts(quote_rows)
        .where((F.col("file") == expected_file) & F.col("label").rlike("^[0-9]+$"))
        .withColumnRenamed("label", "snapshot")
        .drop("kind", "file")
    )


def latest_snapshot(quote_rows: DataFrame, expected_file: str = QUOTE_FILE) -> DataFrame:
    """Per competition the greatest qualifying snapshot label: (competition, snapshot, path)."""
    q = qualifying_quote_rows(quote_rows.select("path"), expected_file)
    return q.groupBy("competition").agg(
        F.max("snapshot").alias("snapshot"), F.max_by("path", "snapshot").alias("path")
    )


def latest_quote_rows(quote_rows: DataFrame, expected_file: str = QUOTE_FILE) -> DataFrame:
    """Rows of each competition's latest snapshot file."""
    latest = latest_snapshot(quote_rows, expected_file).select("path")
    return qualifying_quote_rows(quote_rows.join(latest, "path", "left_semi"), expected_file)


def map_by_position(rows: DataFrame, positions: dict[str, int] = ANCHOR_POSITIONS, min_width: int = 12) -> DataFrame:
    """Binds cells to fields by position; rows narrower than ``min_width`` drop."""
    keep = [c for c in rows.columns if c not in ("cells", "error")]
    return rows.where(F.size("cells") >= min_width).select(
        *keep, *[F.get(F.col("cells"), pos).alias(field) for field, pos in positions.items()]
    )


def coerce_or_null(mapped: DataFrame) -> DataFrame:
    """Types price-list fields; empty, numeric zero or unparsable values give NULL."""
    keep = [c for c in mapped.columns if c not in ANCHOR_POSITIONS]
    role = C.text_or_null(F.col("role"))
    return mapped.select(
        *keep,
        C.int_or_null(F.col("id"), "bigint").alias("source_id"),
        F.upper(role).alias("role"),
        C.text_or_null(F.col("name")).alias("name"),
        C.text_or_null(F.col("team")).alias("team"),
        C.int_or_null(F.col("price_current"), "int").alias("price_current"),
        C.int_or_null(F.col("price_initial"), "int").alias("price_initial"),
        C.int_or_null(F.col("market_value"), "int").alias("market_value"),
    )


def anchor_kept(typed: DataFrame) -> Column:
    return (
        F.col("name").isNotNull()
        & F.col("team").isNotNull()
        & F.col("price_current").isNotNull()
        & F.col("price_initial").isNotNull()
        & F.coalesce(F.col("role").isin(*ROLES), F.lit(False))
    )


def validate_anchor(kept: DataFrame) -> DataFrame:
    """Adds ``errors`` (role, price_current, price_initial, in that order) and ``valid``."""
    errors = F.filter(
        F.array(
            F.when(~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), F.lit("role")),
            F.when(F.col("price_current") < 1, F.lit("price_current")),
            F.when(F.col("price_initial") < 1, F.lit("price_initial")),
        ),
        lambda e: e.isNotNull(),
    )
    return kept.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def stage_anchor(quote_rows: DataFrame, latest_only: bool = True) -> DataFrame:
    """Typed price-list rows kept by the required-field rule, with ``errors``/``valid``.

    ``latest_only`` keeps each competition's newest drop; otherwise every
    qualifying drop is staged."""
    rows = latest_quote_rows(quote_rows) if latest_only else qualifying_quote_rows(quote_rows)
    typed = coerce_or_null(map_by_position(data_rows(rows)))
    return validate_anchor(typed.where(anchor_kept(typed)))


# ---------------------------------------------------------------- season statistics


def is_season_file(label: Column, file: Column, expected_file: str = STATS_FILE) -> Column:
    """A file of season statistics: the expected name in a folder with one hyphen in its label."""
    return (file == expected_file) & (F.length(label) - F.length(F.regexp_replace(label, "-", "")) == 1)


def scan_seasons(stat_rows: DataFrame, expected_file: str = STATS_FILE) -> DataFrame:
    """Rows of season folders (one hyphen in the label) holding the expected file.

    A file with an error row contributes nothing; other seasons are unaffected."""
    parsed = with_path_parts(stat_rows).where(is_season_file(F.col("label"), F.col("file"), expected_file))
    broken = parsed.where(F.col("error").isNotNull()).select("path").distinct()
    return (
        parsed.join(broken, "path", "left_anti")
        .where(F.col("row_no").isNotNull())
        .select("path", "competition", F.col("label").alias("season"), "row_no", "cells")
    )


def header_positions(stat_rows: DataFrame, headers: dict[str, str] = HISTORY_HEADERS, header_row: int = 2) -> DataFrame:
    """(path, field, position): the greatest 0-based position of each known header per readable stats file."""
    parsed = with_path_parts(stat_rows).where(F.col("file") == STATS_FILE)
    broken = parsed.where(F.col("error").isNotNull()).select("path").distinct()
    lookup = F.create_map(*[F.lit(x) for kv in headers.items() for x in kv])
    return (
        parsed.where((F.col("row_no") == header_row) & F.col("cells").isNotNull())
        .join(broken, "path", "left_anti")
        .select("path", F.posexplode("cells").alias("position", "cell"))
        .select("path", "position", F.element_at(lookup, F.lower(C.strip_space(F.col("cell.text")))).alias("field"))
        .where(F.col("field").isNotNull())
        .groupBy("path", "field")
        .agg(F.max("position").cast("int").alias("position"))
    )


def _positions_wide(positions: DataFrame, fields) -> DataFrame:
    return positions.groupBy("path").agg(
        *[F.max(F.when(F.col("field") == f, F.col("position"))).alias(f"pos_{f}") for f in fields]
    )


def coerce_or_default(season_rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Types history fields by header position; missing or unparsable gives 0 or 6.0."""
    fields = sorted(set(HISTORY_HEADERS.values()))
    wide = _positions_wide(positions, fields)
    rows = data_rows(season_rows).join(wide, "path", "left")

    def cell(field: str) -> Column:
        return F.get(F.col("cells"), F.col(f"pos_{field}"))

    return rows.select(
        "path",
        "row_no",
        "season",
        "competition",
        C.int_or_default(cell("id"), 0, "bigint").alias("source_id"),
        C.text_or_null(cell("name")).alias("name"),
        C.text_or_null(cell("team")).alias("team"),
        C.int_or_default(cell("rated_apps")).alias("rated_apps"),
        C.double_or_default(cell("mean_rating")).alias("mean_rating"),
        C.double_or_default(cell("source_score")).alias("source_score"),
        *[C.int_or_default(cell(f)).alias(f) for f in HISTORY_INT_FIELDS if f != "rated_apps"],
    )


def history_kept() -> Column:
    return F.col("name").isNotNull() & F.col("team").isNotNull()


def validate_history(kept: DataFrame) -> DataFrame:
    """Adds ``errors`` (negative counters, then mean_rating outside [0, 10]) and ``valid``."""
    checks = [F.when(F.col(c) < 0, F.lit(c)) for c in HISTORY_NON_NEGATIVE]
    checks.append(F.when(~F.col("mean_rating").between(0.0, 10.0), F.lit("mean_rating")))
    errors = F.filter(F.array(*checks), lambda e: e.isNotNull())
    return kept.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def stage_history(stat_rows: DataFrame) -> DataFrame:
    """Typed season-statistics rows kept by the required-field rule, with ``errors``/``valid``."""
    typed = coerce_or_default(scan_seasons(stat_rows), header_positions(stat_rows))
    return validate_history(typed.where(history_kept()))


FACT_COLUMNS = (
    "player_uid",
    "season",
    "rated_apps",
    "scored_apps",
    "mean_rating",
    "source_score",
    "league_score",
    "goals",
    "assists",
    "assists_soft",
    "assists_classic",
    "assists_gold",
    "yellow_cards",
    "red_cards",
    "own_goals",
    "pens_scored",
    "pens_missed",
    "pens_saved",
    "goals_conceded",
    "clean_sheets",
)


def project_season_fact(resolved: DataFrame, keep=("path", "row_no")) -> DataFrame:
    """Shapes resolved history rows into the season-fact layout (no aggregation)."""
    null_int = F.lit(None).cast("int")
    return resolved.select(
        *keep,
        "player_uid",
        "season",
        "rated_apps",
        F.col("rated_apps").alias("scored_apps"),
        "mean_rating",
        "source_score",
        F.lit(None).cast("double").alias("league_score"),
        "goals",
        "assists",
        null_int.alias("assists_soft"),
        null_int.alias("assists_classic"),
        null_int.alias("assists_gold"),
        "yellow_cards",
        "red_cards",
        "own_goals",
        "pens_scored",
        "pens_missed",
        "pens_saved",
        "goals_conceded",
        null_int.alias("clean_sheets"),
    )
