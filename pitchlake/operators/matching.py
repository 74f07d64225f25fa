"""Fuzzy name matching by token-set ratio.

Only distinct names are scored; rows join back afterwards.  Names meet all candidates in
blocks, where letters in common bound the scores and few pairs are scored; pairs that are
not asked for never leave a task.

:func:`candidate_pairs` lists pairs for other ways of scoring: names sharing a token, or names
whose token strings share enough padded trigrams (q-gram count lemma) and have close enough
lengths for their ratio to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from pitchlake.functions.cells import strip_space
from pitchlake.functions.name_ranking import NameBlock
from pitchlake.session import spread
from pitchlake.functions.similarity import (
    name_tokens,
    tagged_trigrams,
    trigram_bound,
)


def match_candidates(dim_player: DataFrame, dim_player_season: DataFrame) -> DataFrame:
    """One uid per (stored name, lower-cased trimmed team); the greatest uid wins."""
    ps = dim_player_season.select("player_uid", F.lower(strip_space(F.col("team"))).alias("team"))
    return (
        dim_player.select("player_uid", "name")
        .join(ps, "player_uid")
        .groupBy("name", "team")
        .agg(F.max("player_uid").alias("player_uid"))
    )


def _names(df: DataFrame, side: str) -> DataFrame:
    names = df.select(F.col("name").alias(f"{side}_name")).where(F.col(f"{side}_name").isNotNull()).distinct()
    names = spread(names, f"{side}_name")
    tokens = name_tokens(F.col(f"{side}_name"))
    text = F.array_join(tokens, " ")
    return names.select(f"{side}_name", tokens.alias(f"{side}_tokens"), F.length(text).alias(f"{side}_len"), tagged_trigrams(text).alias(f"{side}_grams"))


def least_shared_trigrams(length: Column, threshold: float) -> Column:
    """Fewest shared padded trigrams a string of ``length`` needs with any string
    whose length allows the ratio to reach ``threshold`` (least over those lengths)."""
    t = float(threshold)
    lo = F.ceil(length * F.lit(t / (200.0 - t))) if t < 200 else length
    hi = F.floor(length * F.lit((200.0 - t) / t)) if t > 0 else length * 1000
    lengths = F.sequence(F.greatest(lo, F.lit(0)).cast("int"), F.greatest(hi, lo, F.lit(0)).cast("int"))
    return F.array_min(F.transform(lengths, lambda lb: trigram_bound(length, lb, t)))


def _gram_prefixes(names: DataFrame, side: str, weights: DataFrame, threshold: float) -> DataFrame:
    """Each name's rarest grams, as many as any pair reaching ``threshold`` must share one of.

    With grams in one global order (fewest pairs first), two strings sharing at
    least k grams share one among the first n - k + 1 grams of each."""
    n, length = f"{side}_name", F.col(f"{side}_len")
    keep = F.size(f"{side}_grams") - least_shared_trigrams(length, threshold) + 1
    grams = names.select(n, F.greatest(keep, F.lit(1)).alias("_keep"), F.explode(f"{side}_grams").alias("g"))
    w = Window.partitionBy(n).orderBy("weight", "g")
    ranked = spread(grams.join(weights, "g"), n).withColumn("_rank", F.row_number().over(w))
    return ranked.where(F.col("_rank") <= F.col("_keep")).select(n, "g")


def candidate_pairs(l: DataFrame, r: DataFrame, threshold: float) -> DataFrame:
    """Name pairs worth scoring, with both names' tokens: those sharing a token,
    and those sharing enough padded trigrams of their token strings for their
    ratio to reach ``threshold``.

    Trigram pairs come from a prefix filter: each name indexes only its
    rarest grams, so the grams shared by most names mostly stay out of the
    join; each pair's full overlap is counted once it meets both names' arrays."""
    by_token = (
        l.select("left_name", F.explode("left_tokens").alias("t"))
        .join(r.select("right_name", F.explode("right_tokens").alias("t")), "t")
        .select("left_name", "right_name")
    )
    lc = l.select(F.explode("left_grams").alias("g")).groupBy("g").agg(F.count("*").alias("lc"))
    rc = r.select(F.explode("right_grams").alias("g")).groupBy("g").agg(F.count("*").alias("rc"))
    weights = lc.join(rc, "g", "full").select("g", (F.coalesce("lc", F.lit(0)) * F.coalesce("rc", F.lit(0))).alias("weight"))
    by_grams = _gram_prefixes(l, "left", weights, threshold).join(_gram_prefixes(r, "right", weights, threshold), "g").select("left_name", "right_name")
    la, lb = F.col("left_len"), F.col("right_len")
    shares_token = F.size(F.array_intersect("left_tokens", "right_tokens")) > 0
    shared = F.size(F.array_intersect("left_grams", "right_grams"))
    close = (shared >= trigram_bound(la, lb, threshold)) & (F.lit(200.0) * F.least(la, lb) >= F.lit(threshold) * (la + lb))
    return (
        spread(by_token.unionByName(by_grams), "left_name", "right_name")
        .distinct()
        .join(l, "left_name")
        .join(r, "right_name")
        .where(shares_token | close)
        .select("left_name", "right_name", "left_tokens", "right_tokens")
    )


def _found_in_blocks(names: DataFrame, others: DataFrame, find: Callable[[NameBlock, list[str]], list[tuple[str, float]]], block_names: int = 20_000) -> DataFrame:
    """(name, candidate_name, score) of what ``find`` returns for each distinct name in each block of the others.

    Every name meets every other one, but within a task's memory: only names are shuffled, once
    for each block, and only what is found leaves a task."""
    names, others = (df.select("name").where("name IS NOT NULL").distinct().withColumn("tokens", name_tokens(F.col("name"))) for df in (names, others))
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(1, -(-others.count() // block_names))
    groups = -(-4 * tasks // blocks)  # several lots for each task, to even them out

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        lots = df.withColumn(own, F.pmod(F.xxhash64("name"), F.lit(n)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))
        return spread(lots, "record_group", "block")

    def compare(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(block):
            ready = NameBlock(block["name"].tolist(), [list(t) for t in block["tokens"]])
            found = [(name, *hit) for name, tokens in zip(asked["name"], asked["tokens"]) for hit in find(ready, list(tokens))]
        return pd.DataFrame(found, columns=["name", "candidate_name", "score"]).astype({"score": "float64"})

    left = dealt(names, "record_group", groups, "block", blocks).groupBy("record_group", "block")
    right = dealt(others, "block", blocks, "record_group", groups).groupBy("record_group", "block")
    return left.cogroup(right).applyInPandas(compare, "name string, candidate_name string, score double")


def similarity_join(left: DataFrame, right: DataFrame, threshold: float = 85.0) -> DataFrame:
    """Pairs of names with token-set ratio at or above ``threshold``."""
    found = _found_in_blocks(left, right, lambda block, tokens: block.reaching(tokens, threshold))
    return found.select(F.col("name").alias("left_name"), F.col("candidate_name").alias("right_name"), "score")


def ranked_candidates(records: DataFrame, candidates: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` best candidates per distinct record name: (name, candidate_name, candidate_uid, score, rank, best_score).

    A best candidate may score anything, so every record name meets every candidate
    name, block by block; each block returns its best ``k`` only."""
    found = _found_in_blocks(records, candidates, lambda block, tokens: block.best(tokens, k))
    uids = candidates.select(F.col("name").alias("candidate_name"), F.col("player_uid").alias("candidate_uid"))
    w = Window.partitionBy("name").orderBy(F.desc("score"), "candidate_name", "candidate_uid")
    ranked = found.join(uids, "candidate_name").withColumns({"rank": F.row_number().over(w), "best_score": F.first("score").over(w)})
    return ranked.where(F.col("rank") <= k)


def resolve_fuzzy(records: DataFrame, candidates: DataFrame, threshold: float = 85.0) -> DataFrame:
    """Best candidate per record, its uid accepted only at or above the threshold."""
    best = ranked_candidates(records, candidates, 1).select("name", "candidate_name", "candidate_uid", "best_score")
    out = records.join(best, "name", "left")
    score = F.coalesce(F.col("best_score"), F.lit(0.0))
    return out.select(
        "path",
        "row_no",
        "name",
        score.alias("best_score"),
        "candidate_name",
        F.when(score >= threshold, F.col("candidate_uid")).alias("player_uid"),
        F.lit(False).alias("manual"),
    )


def review_queue(records: DataFrame, candidates: DataFrame, k: int = 3, threshold: float = 85.0) -> DataFrame:
    """Top-k candidates of each record whose best one stays below the threshold, with status UNRESOLVED."""
    ranked = ranked_candidates(records, candidates, k).where(F.col("best_score") < threshold)
    return records.join(ranked, "name").select(
        "path",
        "row_no",
        "name",
        "team",
        "season",
        F.col("rank").cast("int"),
        "candidate_uid",
        "candidate_name",
        "score",
        F.lit("UNRESOLVED").alias("status"),
    )
