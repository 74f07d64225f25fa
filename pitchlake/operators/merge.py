"""Keyed, ordered merges (upserts) with a conflict policy per column.

Parquet has no MERGE or primary keys, so an upsert is one set-based
aggregation: the stored rows and the batch are unioned, every row carries an
order (stored rows first, then the batch's own order), and each key keeps

* ``first``: the value of its first row (``min_by``),
* ``last``: the value of its last row, NULLs included (``max_by``),
* ``last_non_null``: the value of its last row where it is not NULL.

Duplicates inside a batch follow the same policy as conflicts with stored
rows, exactly as row-by-row ``INSERT ... ON CONFLICT`` in file order would.
The aggregation is partial (map-side), so a hot key never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ORDER = "_merge_order"


def ordered_merge(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    first: Sequence[str] = (),
    last: Sequence[str] = (),
    last_non_null: Sequence[str] = (),
    target_first: bool = True,
) -> DataFrame:
    """Merge ``batch`` into ``target`` (which may be None for an empty table).

    ``order`` names batch columns that order its rows.  With ``target_first``
    stored rows precede every batch row; otherwise stored rows must carry the
    ``order`` columns too and compete by them (so a late, older batch never
    wins)."""
    cols = list(keys) + list(first) + list(last) + list(last_non_null)
    if target_first:
        src = F.lit(1)
        b = batch.select(*cols, F.struct(src.alias("_src"), *[F.col(c) for c in order]).alias(_ORDER))
        parts = [b]
        if target is not None:
            nulls = [F.lit(None).cast(batch.schema[c].dataType).alias(c) for c in order]
            parts.insert(0, target.select(*cols, F.struct(F.lit(0).alias("_src"), *nulls).alias(_ORDER)))
    else:
        b = batch.select(*cols, *[c for c in order if c not in cols])
        parts = [b]
        if target is not None:
            parts.insert(0, target.select(*b.columns))
        parts = [p.withColumn(_ORDER, F.struct(*[F.col(c) for c in order])) for p in parts]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)

    aggs = []
    if first:
        aggs.append(F.min_by(F.struct(*first), _ORDER).alias("_first"))
    if last:
        aggs.append(F.max_by(F.struct(*last), _ORDER).alias("_last"))
    for c in last_non_null:
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(_ORDER))).alias(c))
    if not target_first:
        aggs.append(F.max(_ORDER).alias(_ORDER))
    merged = union.groupBy(*keys).agg(*aggs) if aggs else union.select(*keys).distinct()
    out = [F.col(k) for k in keys]
    out += [F.col(f"_first.{c}").alias(c) for c in first]
    out += [F.col(f"_last.{c}").alias(c) for c in last]
    out += [F.col(c) for c in last_non_null]
    if not target_first:
        out += [F.col(f"{_ORDER}.{c}").alias(c) for c in order if c not in cols]
    return merged.select(*out)


# ------------------------------------------------------------------ presets

PLAYER_COLUMNS = ("player_uid", "name", "name_lower", "birth_date")
PLAYER_SEASON_ATTRS = ("team", "role", "price_initial", "price_current", "market_value")
FACT_LAST = (
    "rated_apps",
    "scored_apps",
    "mean_rating",
    "source_score",
    "goals",
    "assists",
    "yellow_cards",
    "red_cards",
    "pens_scored",
    "pens_saved",
    "goals_conceded",
)
FACT_FIRST = (
    "league_score",
    "assists_soft",
    "assists_classic",
    "assists_gold",
    "own_goals",
    "pens_missed",
    "clean_sheets",
)


def merge_coalesce(target: DataFrame | None, batch: DataFrame, order: Sequence[str]) -> DataFrame:
    """Player dimension: names keep their first value, birth date the last known one."""
    return ordered_merge(
        target, batch, ["player_uid"], order, first=["name", "name_lower"], last_non_null=["birth_date"]
    ).select(*PLAYER_COLUMNS)


def merge_overwrite(target: DataFrame | None, batch: DataFrame, order: Sequence[str]) -> DataFrame:
    """Player-season dimension: the last row wins on every attribute, NULLs included."""
    return ordered_merge(target, batch, ["player_uid", "season"], order, last=PLAYER_SEASON_ATTRS)


def merge_distinct_dimension(target: DataFrame | None, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Adds the batch's distinct keys; stored rows and their attributes survive."""
    new = batch.select(*keys).distinct()
    if target is None:
        return new
    extra = [c for c in target.columns if c not in keys]
    added = new.join(target.select(*keys), list(keys), "left_anti")
    added = added.select(*keys, *[F.lit(None).cast(target.schema[c].dataType).alias(c) for c in extra])
    return target.unionByName(added)


def merge_insert_only(target: DataFrame | None, batch: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds keys not yet stored, from their first batch row; stored rows are untouched."""
    firsts = ordered_merge(None, batch, ["player_uid"], order, first=["name", "name_lower", "birth_date"])
    if target is None:
        return firsts.select(*PLAYER_COLUMNS)
    added = firsts.join(target.select("player_uid"), "player_uid", "left_anti")
    return target.select(*PLAYER_COLUMNS).unionByName(added.select(*PLAYER_COLUMNS))


def merge_partial(target: DataFrame | None, batch: DataFrame, order: Sequence[str]) -> DataFrame:
    """Season facts: eleven measures take the last value, seven keep the first."""
    return ordered_merge(
        target, batch, ["player_uid", "season"], order, first=FACT_FIRST, last=FACT_LAST
    )
