"""Canonical builds: price list to dimensions, history to season facts, gates.

The builds write to a :class:`~pitchlake.sources.store.TableStore`.  Every
table is written as a new version, so a rerun replaces rather than appends,
and an upsert reads the stored version while it writes the next one.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchlake.functions import names as N
from pitchlake.operators import identity as I
from pitchlake.operators import merge as M
from pitchlake.operators import quality as Q
from pitchlake.operators import staging as S
from pitchlake.plans.staging import CURRENT_SEASON, needed_workbooks, quotes, stats
from pitchlake.session import new_run_root
from pitchlake.sources.store import TableStore
from pitchlake.sources.workbooks import list_workbooks, scan_workbooks

DIM_PLAYER = T.StructType(
    [
        T.StructField("player_uid", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("name_lower", T.StringType()),
        T.StructField("birth_date", T.DateType()),
    ]
)
DIM_PLAYER_SEASON = T.StructType(
    [
        T.StructField("player_uid", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("price_initial", T.IntegerType()),
        T.StructField("price_current", T.IntegerType()),
        T.StructField("market_value", T.IntegerType()),
    ]
)
DIM_TEAM_SEASON = T.StructType(
    [
        T.StructField("team", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("promoted", T.BooleanType()),
        T.StructField("coach", T.StringType()),
    ]
)
_INT = T.IntegerType()
_DBL = T.DoubleType()
FACT_SEASON_AGG = T.StructType(
    [T.StructField("player_uid", T.StringType()), T.StructField("season", T.StringType())]
    + [T.StructField(c, _DBL if c in ("mean_rating", "source_score", "league_score") else _INT) for c in S.FACT_COLUMNS[2:]]
)
XREF_ALIAS = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("source_key", T.StringType()),
        T.StructField("player_uid", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("manual", T.BooleanType()),
    ]
)
CANONICAL = {
    "dim_player": DIM_PLAYER,
    "dim_player_season": DIM_PLAYER_SEASON,
    "dim_team_season": DIM_TEAM_SEASON,
    "fact_season_agg": FACT_SEASON_AGG,
    "xref_alias": XREF_ALIAS,
}
log = logging.getLogger(__name__)
QUARANTINE_COLUMNS = ("source", "path", "row_no", "season", "source_id", "name", "team", "errors")
METRICS = "source string, parsed bigint, matched bigint, minted bigint, inserted bigint, rejected bigint"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Rows conformed to a canonical schema: absent columns NULL, ``manual`` false by default."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            c = F.col(f.name).cast(f.dataType)
            if f.name == "manual":
                c = F.coalesce(c, F.lit(False))
        else:
            c = F.lit(False) if f.name == "manual" else F.lit(None).cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_canonical(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Store a canonical table (partitioned by season where it has one) as a new version."""
    return store.commit(conform(df, CANONICAL[name]), name, canonical_partitions(name))


def read_canonical(store: TableStore, name: str) -> DataFrame | None:
    df = store.read(name, CANONICAL[name])
    return None if df is None else conform(df, CANONICAL[name])


def canonical_partitions(name: str) -> list[str]:
    return ["season"] if "season" in CANONICAL[name].fieldNames() else []


@dataclass
class AnchorLoad:
    staged: DataFrame
    dim_player: DataFrame
    dim_player_season: DataFrame
    dim_team_season: DataFrame
    rejects: DataFrame
    metrics: DataFrame


def anchor_tables(staged: DataFrame, season: str, store: TableStore | None, order=("path", "row_no")):
    """The three dimensions merged from staged price-list rows (not yet written)."""
    valid = I.assign_uids(staged.where(F.col("valid"))).withColumn("season", F.lit(season))
    batch_players = valid.select(
        "player_uid", "name", N.name_lower(F.col("name")).alias("name_lower"), F.lit(None).cast("date").alias("birth_date"), *order
    )
    t_player = read_canonical(store, "dim_player") if store else None
    t_ps = read_canonical(store, "dim_player_season") if store else None
    t_team = read_canonical(store, "dim_team_season") if store else None
    dim_player = M.merge_coalesce(t_player, batch_players, list(order))
    dim_ps = M.merge_overwrite(t_ps, valid, list(order))
    dim_team = M.merge_distinct_dimension(
        t_team if t_team is not None else None, valid.select("team", "season"), ["team", "season"]
    )
    if t_team is None:
        dim_team = conform(dim_team, DIM_TEAM_SEASON)
    return dim_player, dim_ps, dim_team


def anchor_rejects(staged: DataFrame, season: str) -> DataFrame:
    return staged.where(~F.col("valid")).select(
        F.lit("anchor").alias("source"), "path", "row_no", F.lit(season).alias("season"), "source_id", "name", "team", "errors"
    )


def anchor_metrics(staged: DataFrame) -> DataFrame:
    return staged.agg(
        F.lit("anchor").alias("source"),
        F.count("*").alias("parsed"),
        F.lit(None).cast("bigint").alias("matched"),
        F.lit(None).cast("bigint").alias("minted"),
        F.count_if(F.col("valid")).alias("inserted"),
        F.count_if(~F.col("valid")).alias("rejected"),
    )


def build_anchor(quote_rows: DataFrame, store: TableStore, season: str = CURRENT_SEASON) -> AnchorLoad:
    """Latest price list per competition into the three dimensions, with rejects and counts."""
    staged = store.commit(S.stage_anchor(quote_rows, latest_only=True), "_staged_anchor")
    dim_player, dim_ps, dim_team = anchor_tables(staged, season, store)
    dim_player = write_canonical(store, "dim_player", dim_player)
    dim_ps = write_canonical(store, "dim_player_season", dim_ps)
    dim_team = write_canonical(store, "dim_team_season", dim_team)
    rejects = store.commit(anchor_rejects(staged, season), "quarantine_anchor")
    metrics = store.commit(anchor_metrics(staged), "metrics_anchor")
    return AnchorLoad(staged, dim_player, dim_ps, dim_team, rejects, metrics)


@dataclass
class HistoryLoad:
    fact: DataFrame
    dim_player: DataFrame
    unmatched: DataFrame
    rejects: DataFrame
    metrics: DataFrame
    coverage: DataFrame


def resolved_history(stat_rows: DataFrame, quote_rows: DataFrame) -> DataFrame:
    """History rows linked to the latest price lists, as :func:`linked_history` does."""
    return linked_history(S.stage_history(stat_rows), S.stage_anchor(quote_rows, latest_only=True))


def linked_history(staged: DataFrame, anchor: DataFrame) -> DataFrame:
    """Staged history rows with uid and ``is_new`` (rejected rows carry NULL uid)."""
    crosswalk = I.id_crosswalk(anchor)
    valid = I.resolve_by_id(staged.where(F.col("valid")), crosswalk)
    rejected = staged.where(~F.col("valid")).withColumns(
        {"player_uid": F.lit(None).cast("string"), "is_new": F.lit(None).cast("boolean")}
    )
    return valid.unionByName(rejected)


def _minted_players(valid: DataFrame) -> DataFrame:
    """Players known from history only, one row per history row."""
    return valid.where(F.col("is_new")).select(
        "player_uid", "name", N.name_lower(F.col("name")).alias("name_lower"), F.lit(None).cast("date").alias("birth_date"), "season", "path", "row_no"
    )


HISTORY_ORDER = ["season", "path", "row_no"]


def season_facts(spark: SparkSession, root: str) -> DataFrame:
    """The season fact that the history build stores, worked out without writing anything.

    Season and player filters on it reach the staged rows."""
    valid = resolved_history(stats(spark, root), quotes(spark, root)).where(F.col("valid"))
    facts = S.project_season_fact(valid, keep=("path", "row_no"))
    return conform(M.merge_partial(None, facts, HISTORY_ORDER), FACT_SEASON_AGG)


def anchor_dimensions(spark: SparkSession, root: str, season: str = CURRENT_SEASON) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The player, player-season and team-season dimensions that the price-list build stores, unwritten."""
    return anchor_tables(S.stage_anchor(quotes(spark, root), latest_only=True), season, None)


def all_players(spark: SparkSession, root: str) -> DataFrame:
    """The player dimension after both builds, unwritten."""
    valid = resolved_history(stats(spark, root), quotes(spark, root)).where(F.col("valid"))
    return M.merge_insert_only(anchor_dimensions(spark, root)[0], _minted_players(valid), HISTORY_ORDER)


def history_rejects(resolved: DataFrame) -> DataFrame:
    return resolved.where(~F.col("valid")).select(
        F.lit("history").alias("source"), "path", "row_no", "season", "source_id", "name", "team", "errors"
    )


def history_metrics(resolved: DataFrame) -> DataFrame:
    v = F.col("valid")
    return resolved.agg(
        F.lit("history").alias("source"),
        F.count("*").alias("parsed"),
        F.count_if(v & ~F.col("is_new")).alias("matched"),
        F.count_if(v & F.col("is_new")).alias("minted"),
        F.count_if(v).alias("inserted"),
        F.count_if(~v).alias("rejected"),
    )


UNMATCHED_COLUMNS = ("source_id", "name", "team", "season", "player_uid")
UNMATCHED_SCHEMA = "source_id bigint, name string, team string, season string, player_uid string"


def export_unmatched(store: TableStore, unmatched: DataFrame) -> DataFrame:
    """One headed CSV file set per season folder; the season column stays in the files."""
    out = unmatched.select(*UNMATCHED_COLUMNS, F.col("season").alias("season_folder"))
    path_df = store.commit(out, "unmatched_csv", partition_by=["season_folder"], fmt="csv")
    return path_df.select(*UNMATCHED_COLUMNS)


def build_history(stat_rows: DataFrame, anchor: DataFrame, store: TableStore) -> HistoryLoad:
    """All history seasons into the season fact, linking by source id and minting otherwise.

    ``anchor`` has the staged rows of the newest price lists, as :func:`build_anchor` leaves them."""
    resolved = store.commit(linked_history(S.stage_history(stat_rows), anchor), "_resolved_history")
    valid = resolved.where(F.col("valid"))
    dim_player = write_canonical(
        store, "dim_player", M.merge_insert_only(read_canonical(store, "dim_player"), _minted_players(valid), HISTORY_ORDER)
    )
    unmatched = export_unmatched(store, valid.where(F.col("is_new")))
    facts = S.project_season_fact(valid, keep=("path", "row_no"))
    fact = write_canonical(
        store, "fact_season_agg", M.merge_partial(read_canonical(store, "fact_season_agg"), facts, HISTORY_ORDER)
    )
    rejects = store.commit(history_rejects(resolved), "quarantine_history")
    metrics = store.commit(history_metrics(resolved), "metrics_history")
    coverage = store.commit(Q.gate_coverage(metrics), "coverage_history")
    for row in coverage.where("NOT passed").collect():  # one row per load
        log.warning("history load covers too few rows: %s", row.asDict())
    return HistoryLoad(fact, dim_player, unmatched, rejects, metrics, coverage)


def quarantine(store: TableStore) -> DataFrame:
    """Current rejects of both loads."""
    parts = [store.read(n) for n in ("quarantine_anchor", "quarantine_history")]
    parts = [p.select(*QUARANTINE_COLUMNS) for p in parts if p is not None]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- jobs


def _store(spark: SparkSession, job: str) -> TableStore:
    return TableStore(spark, new_run_root(spark, job))


def anchor_build(spark: SparkSession, root: str, season: str = CURRENT_SEASON) -> DataFrame:
    """Latest price lists into the player, player-season and team-season dimensions."""
    return build_anchor(quotes(spark, root), _store(spark, "anchor_build"), season).dim_player_season


def _both_builds(spark: SparkSession, root: str, job: str):
    store = _store(spark, job)
    anchor = build_anchor(quotes(spark, root), store)
    history = build_history(stats(spark, root), anchor.staged, store)
    return store, anchor, history


def history_build(spark: SparkSession, root: str) -> DataFrame:
    """All history seasons into the season fact table."""
    return _both_builds(spark, root, "history_build")[2].fact


def player_seasons(store: TableStore) -> DataFrame:
    """Every player's seasons in a store: listing and prices beside the season's statistics."""
    listed = read_canonical(store, "dim_player_season").select("player_uid", "season", "team", "role", "price_current", "market_value")
    played = read_canonical(store, "fact_season_agg").select("player_uid", "season", "rated_apps", "mean_rating", "goals")
    return listed.join(played, ["player_uid", "season"], "full")


def build_from_workbooks(spark: SparkSession, folder: str, store: TableStore | None = None) -> DataFrame:
    """Both builds straight from a folder of workbooks (``quotes/...`` and ``stats/...``).

    Only files that the builds need are opened, each once; unreadable ones add no rows and stop nothing."""
    store = store or _store(spark, "workbook_build")
    needed = needed_workbooks(list_workbooks(spark, folder)).where("chosen")
    rows = store.commit(scan_workbooks(spark, folder, chosen=needed), "_sheet_rows")
    listed, history = (rows.where(F.col("path").startswith(f"{kind}/")) for kind in ("quotes", "stats"))
    build_history(history, build_anchor(listed, store).staged, store)
    return player_seasons(store)


def load_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Rows parsed, matched, minted, inserted and rejected by both loads."""
    anchor = anchor_metrics(S.stage_anchor(quotes(spark, root), latest_only=True))
    return anchor.unionByName(history_metrics(resolved_history(stats(spark, root), quotes(spark, root))))


def gate_coverage(spark: SparkSession, root: str, minimum: float = 99.0) -> DataFrame:
    """Coverage of the history load with the id match rate."""
    return Q.gate_coverage(history_metrics(resolved_history(stats(spark, root), quotes(spark, root))), minimum)


def quarantine_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected row of both loads with its reasons, stored outside the raw zone."""
    store, _, _ = _both_builds(spark, root, "quarantine_rejects")
    return quarantine(store)


def export_unmatched_job(spark: SparkSession, root: str) -> DataFrame:
    """The unmatched history rows as written to the per-season CSV export, read back."""
    return _both_builds(spark, root, "export_unmatched")[2].unmatched


def report_gates(store: TableStore, season: str, lo: int = 450, hi: int = 650) -> DataFrame:
    """The four gates on the stored player-season dimension; a failure is logged and stops nothing."""
    report = store.commit(Q.verify_player_seasons(read_canonical(store, "dim_player_season"), season, lo, hi).drop("ord"), "gates")
    failed = [r.gate for r in report.where("NOT passed").collect()]  # four gates at most
    if failed:
        log.error("quality gates failed for %s: %s", season, ", ".join(failed))
    return report


def canonical_verify(spark: SparkSession, root: str, season: str = CURRENT_SEASON, lo: int = 450, hi: int = 650) -> DataFrame:
    """The four gates on the current season's player-season dimension, all reported."""
    store = _store(spark, "canonical_verify")
    build_anchor(quotes(spark, root), store, season)
    return report_gates(store, season, lo, hi)


def refresh_store(store: TableStore, quote_rows: DataFrame, stat_rows: DataFrame, season: str = CURRENT_SEASON) -> None:
    """Builds, verifies and loads history into a store, on top of what it already holds."""
    anchor = build_anchor(quote_rows, store, season)
    report_gates(store, season)
    build_history(stat_rows, anchor.staged, store)


def _stored_rows(store: TableStore, run: str) -> DataFrame:
    """(table_name, season, run, rows) of the stored tables; players have no season."""
    players = read_canonical(store, "dim_player").agg(F.count("*").alias("rows"))
    out = players.select(F.lit("dim_player").alias("table_name"), F.lit(None).cast("string").alias("season"), F.lit(run).alias("run"), "rows")
    for name in ("dim_player_season", "dim_team_season", "fact_season_agg"):
        seasons = read_canonical(store, name).groupBy("season").agg(F.count("*").alias("rows"))
        out = out.unionByName(seasons.select(F.lit(name).alias("table_name"), "season", F.lit(run).alias("run"), "rows"))
    return out


def canonical_store_refresh(spark: SparkSession, root: str, store: TableStore | None = None) -> DataFrame:
    """One store loaded before and again after the newest price lists arrive, with its rows after each load."""
    store = store or _store(spark, "canonical_store_refresh")
    listed, history = quotes(spark, root), stats(spark, root)
    earlier = listed.join(S.latest_snapshot(listed).select("path"), "path", "left_anti").select(*listed.columns)
    refresh_store(store, earlier, history)
    before = _stored_rows(store, "before")
    refresh_store(store, listed, history)
    rows = before.unionByName(_stored_rows(store, "after"))

    def of(run: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("run") == run, F.col("rows"))), F.lit(0))

    return rows.groupBy("table_name", "season").agg(of("before").alias("rows_before"), of("after").alias("rows_after"))


def verify_failed(report: DataFrame) -> bool:
    """True when any gate of a report failed (the signal a scheduler acts on)."""
    return report.where(~F.col("passed")).limit(1).count() > 0


def publish_if_valid(spark: SparkSession, root: str, season: str = CURRENT_SEASON, lo: int = 450, hi: int = 650, store: TableStore | None = None) -> DataFrame:
    """Build the dimensions, gate them, and publish them only when every gate passes.

    The three tables are written first and become visible together."""
    store = store or _store(spark, "publish_if_valid")
    staging = TableStore(spark, f"{store.root}/_candidate")
    staged = staging.commit(S.stage_anchor(quotes(spark, root), latest_only=True), "_staged_anchor")
    dim_player, dim_ps, dim_team = anchor_tables(staged, season, store)
    dim_ps = staging.commit(conform(dim_ps, DIM_PLAYER_SEASON), "dim_player_season")
    report = Q.verify_player_seasons(dim_ps, season, lo, hi)
    ok = not verify_failed(report)
    published = 0
    if ok:
        tables = {"dim_player": dim_player, "dim_player_season": dim_ps, "dim_team_season": dim_team}
        store.release({name: (conform(df, CANONICAL[name]), canonical_partitions(name)) for name, df in tables.items()})
        published = dim_ps.count()
    pub = spark.createDataFrame(
        [(5, "published", season, published, ok, None)], "ord int, gate string, group string, observed bigint, passed boolean, detail string"
    )
    return report.unionByName(pub).drop("ord")


def gate_row_count(spark: SparkSession, root: str, seasons=("2025-26", "2024-25"), lo: int = 450, hi: int = 650) -> DataFrame:
    """Row count of each expected season of the player-season dimension."""
    return Q.gate_row_count(anchor_dimensions(spark, root)[1], list(seasons), lo, hi)


def merged_player_seasons(spark: SparkSession, root: str, season: str = CURRENT_SEASON) -> DataFrame:
    """Player-season dimension merged from every qualifying drop in snapshot order."""
    staged = S.stage_anchor(quotes(spark, root), latest_only=False)
    valid = I.assign_uids(staged.where(F.col("valid"))).withColumn("season", F.lit(season))
    return M.merge_overwrite(None, valid, ["snapshot", "path", "row_no"])


def gate_not_null(spark: SparkSession, root: str) -> DataFrame:
    """Rows lacking team or role per season of the merged player-season dimension."""
    return Q.gate_not_null(merged_player_seasons(spark, root))


def gate_distinct(spark: SparkSession, root: str, minimum: int = 3) -> DataFrame:
    """Distinct roles per season of the player-season dimension."""
    return Q.gate_distinct(anchor_dimensions(spark, root)[1], "role", minimum)


def gate_unique(spark: SparkSession, root: str) -> DataFrame:
    """Keys of the rating feed that occur more than once."""
    from pitchlake.sources.tables import read_table

    return Q.gate_unique(read_table(spark, root, "match_ratings"), ["source_id", "season", "matchday"], "match_ratings")


def gate_references(spark: SparkSession, root: str) -> DataFrame:
    """Season facts without a player row, and line-up players without a feed delivery."""
    from pitchlake.sources.tables import read_table

    facts = Q.gate_references(season_facts(spark, root), all_players(spark, root), ["player_uid"], "fact_season_agg")
    keys = ["season", "matchday", "source_id"]
    lineups = Q.gate_references(read_table(spark, root, "lineups"), read_table(spark, root, "match_ratings"), keys, "lineups")
    return facts.unionByName(lineups)


def season_lookup(spark: SparkSession, root: str, season: str = "2024-25", uid: str | None = None) -> DataFrame:
    """A season's facts joined to player names, optionally for one player uid."""
    season_facts(spark, root).createOrReplaceTempView("fact_season_agg")
    all_players(spark, root).createOrReplaceTempView("dim_player")
    return spark.sql(
        """
        SELECT f.player_uid, f.season, p.name, f.rated_apps, f.mean_rating, f.goals, f.assists
        FROM fact_season_agg f LEFT JOIN dim_player p ON p.player_uid = f.player_uid
        WHERE f.season = :season AND (:uid IS NULL OR f.player_uid = :uid)
        """,
        args={"season": season, "uid": uid},
    )


def ask_store(store: TableStore, question: str, **parameters) -> DataFrame:
    """The answer to any SELECT on the canonical tables as they are stored, by their own names.

    ``:name`` in the question stands for the value of that parameter, which is always data and
    never part of the statement.  The tables become temporary views of the session, and filters
    on the season choose the files that are read."""
    for name in CANONICAL:
        table = read_canonical(store, name)
        if table is None:
            table = store.spark.createDataFrame([], CANONICAL[name])
        table.createOrReplaceTempView(name)
    return store.spark.sql(question, args=parameters)


#: How each team's roles are staffed this season, and how much of that was seen in a past season.
TEAM_ROLES = """
SELECT now.team, now.role, count(*) AS players, sum(now.price_current) AS price,
       count(f.player_uid) AS known, coalesce(sum(f.goals), 0) AS goals
FROM dim_player_season now
LEFT JOIN fact_season_agg f ON f.player_uid = now.player_uid AND f.season = :past
WHERE now.season = :season
GROUP BY now.team, now.role
"""


def query_canonical(
    spark: SparkSession, root: str, question: str = TEAM_ROLES, parameters: dict | None = None, store: TableStore | None = None
) -> DataFrame:
    """Answers a question on stored canonical tables; without a store, the tables are built into one first."""
    store = store or _both_builds(spark, root, "query_canonical")[0]
    return ask_store(store, question, **(parameters or {"season": CURRENT_SEASON, "past": "2024-25"}))


def recent_seasons(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Season facts of the ``n`` latest seasons."""
    fact = season_facts(spark, root)
    latest = fact.select("season").distinct().orderBy(F.desc("season")).limit(n)
    return fact.join(latest, "season", "left_semi").select("player_uid", "season", "rated_apps", "mean_rating", "goals")


def write_canonical_job(spark: SparkSession, root: str) -> DataFrame:
    """Store all canonical tables; report each table's stored rows and partitions.

    Writing a second time produces the same contents (idempotent creation)."""
    store, anchor, history = _both_builds(spark, root, "write_canonical")
    xref = read_canonical(store, "xref_alias")
    if xref is None:
        from pitchlake.sources.tables import read_table

        links = read_table(spark, root, "alias_links")
        xref = write_canonical(store, "xref_alias", I.winning_aliases(links).select("source", "source_key", F.col("alias_uid").alias("player_uid"), F.col("alias_confidence").alias("confidence"), F.col("alias_manual").alias("manual")))
    tables = {
        "dim_player": history.dim_player,
        "dim_player_season": anchor.dim_player_season,
        "dim_team_season": anchor.dim_team_season,
        "fact_season_agg": history.fact,
        "xref_alias": xref,
    }
    parts = []
    for name, df in tables.items():
        has_season = "season" in df.columns
        parts.append(
            df.agg(
                F.lit(name).alias("table"),
                F.count("*").alias("rows"),
                (F.count_distinct("season") if has_season else F.lit(0)).cast("bigint").alias("partitions"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_coalesce(spark: SparkSession, root: str) -> DataFrame:
    """Player dimension from every qualifying drop in snapshot order."""
    staged = S.stage_anchor(quotes(spark, root), latest_only=False)
    valid = I.assign_uids(staged.where(F.col("valid")))
    batch = valid.select("player_uid", "name", N.name_lower(F.col("name")).alias("name_lower"), F.lit(None).cast("date").alias("birth_date"), "snapshot", "path", "row_no")
    return M.merge_coalesce(None, batch, ["snapshot", "path", "row_no"])


def merge_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """Player-season dimension where the last row wins, NULLs included."""
    return merged_player_seasons(spark, root)


def merge_distinct_dimension(spark: SparkSession, root: str, season: str = CURRENT_SEASON) -> DataFrame:
    """Distinct (team, season) of the latest price lists."""
    staged = S.stage_anchor(quotes(spark, root), latest_only=True)
    batch = staged.where(F.col("valid")).select("team", F.lit(season).alias("season"))
    return M.merge_distinct_dimension(None, batch, ["team", "season"])


def merge_insert_only(spark: SparkSession, root: str) -> DataFrame:
    """Player dimension after adding the players minted by the history load."""
    return all_players(spark, root)


def merge_partial(spark: SparkSession, root: str) -> DataFrame:
    """Season facts merged twice: earlier seasons first, then all seasons again."""
    resolved = resolved_history(stats(spark, root), quotes(spark, root)).where(F.col("valid"))
    facts = S.project_season_fact(resolved)
    newest = facts.agg(F.max("season")).first()[0]
    earlier = facts.where(F.col("season") < F.lit(newest))
    target = M.merge_partial(None, earlier, ["season", "path", "row_no"])
    return M.merge_partial(target, facts, ["season", "path", "row_no"]).select(*S.FACT_COLUMNS)


def project_season_fact(spark: SparkSession, root: str) -> DataFrame:
    """Valid, resolved history rows in the twenty-column season-fact layout."""
    resolved = resolved_history(stats(spark, root), quotes(spark, root)).where(F.col("valid"))
    return S.project_season_fact(resolved)
