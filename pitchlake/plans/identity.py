"""Identity jobs: match keys, uids, id linking, fuzzy matching and aliases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.operators import identity as I
from pitchlake.operators import matching as MT
from pitchlake.operators import staging as S
from pitchlake.plans import builds as B
from pitchlake.plans.staging import quotes, stats
from pitchlake.session import written_table
from pitchlake.sources.tables import read_table


def normalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Match key and lower-cased form of every distinct rating-feed name."""
    return I.normalize_names(read_table(spark, root, "match_ratings"))


def _kept_anchor_all(spark: SparkSession, root: str) -> DataFrame:
    typed = S.coerce_or_null(S.map_by_position(S.data_rows(quotes(spark, root))))
    return typed.where(S.anchor_kept(typed))


def assign_uids(spark: SparkSession, root: str) -> DataFrame:
    """A stable uid from the name of every kept price-list row."""
    return I.assign_uids(_kept_anchor_all(spark, root)).select("path", "row_no", "source_id", "name", "player_uid")


def id_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    """Source id to uid from the latest price lists."""
    return I.id_crosswalk(S.stage_anchor(quotes(spark, root), latest_only=True))


def _resolved(spark: SparkSession, root: str) -> DataFrame:
    return B.resolved_history(stats(spark, root), quotes(spark, root)).where(F.col("valid"))


def resolve_by_id(spark: SparkSession, root: str) -> DataFrame:
    """Every valid history row with its uid, minted when the source id is unknown."""
    return _resolved(spark, root).select("path", "row_no", "season", "source_id", "name", "player_uid", "is_new")


def unmatched_records(spark: SparkSession, root: str) -> DataFrame:
    """Valid history rows whose source id is not in the current price list."""
    return I.unmatched_records(_resolved(spark, root)).select("path", "row_no", "source_id", "name", "team", "season", "player_uid")


def flag_homonyms(spark: SparkSession, root: str) -> DataFrame:
    """Names shared by several source ids in the latest price lists."""
    return I.flag_homonyms(S.stage_anchor(quotes(spark, root), latest_only=True))


def apply_alias_overrides(spark: SparkSession, root: str) -> DataFrame:
    """Resolved history rows after recorded aliases; manual beats automatic."""
    out = I.apply_alias_overrides(_resolved(spark, root), read_table(spark, root, "alias_links"))
    return out.select("path", "row_no", "source_id", "player_uid", "origin")


def identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of uids tied together by alias keys, named by their least uid."""
    return I.identity_components(read_table(spark, root, "alias_links"))


def _candidates(spark: SparkSession, root: str) -> DataFrame:
    players, seasons, _ = B.anchor_dimensions(spark, root)
    return MT.match_candidates(players, seasons)


def match_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidate list for fuzzy matching: one uid per (name, normalised team)."""
    return _candidates(spark, root)


def similarity_join(spark: SparkSession, root: str, threshold: float = 85.0) -> DataFrame:
    """Rating-feed names paired with price-list names by token-set ratio."""
    left = read_table(spark, root, "match_ratings").select("name")
    right = _kept_anchor_all(spark, root).select("name")
    return MT.similarity_join(left, right, threshold)


def _to_match(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Unmatched history rows and the candidates for them, each worked out once."""
    anchor = written_table(S.stage_anchor(quotes(spark, root), latest_only=True), "staged-anchor")
    resolved = B.linked_history(S.stage_history(stats(spark, root)), anchor).where(F.col("valid"))
    records = I.unmatched_records(resolved).select("path", "row_no", "name", "team", "season")
    players, seasons, _ = B.anchor_tables(anchor, B.CURRENT_SEASON, None)
    return written_table(records, "unmatched"), written_table(MT.match_candidates(players, seasons), "candidates")


def resolve_fuzzy(spark: SparkSession, root: str, threshold: float = 85.0) -> DataFrame:
    """Best fuzzy candidate of each unmatched history row."""
    return MT.resolve_fuzzy(*_to_match(spark, root), threshold)


def review_queue(spark: SparkSession, root: str, k: int = 3, threshold: float = 85.0) -> DataFrame:
    """Unresolved history rows with their top-k candidates."""
    return MT.review_queue(*_to_match(spark, root), k, threshold)
