"""Quality gates.  Every gate returns ``(gate, group, observed, passed[, detail])``
rows so that gates can be unioned into one report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gate_row_count(df: DataFrame, seasons: Sequence[str], lo: int = 450, hi: int = 650, by: str = "season") -> DataFrame:
    """Each expected season's row count lies in [lo, hi]; an absent season counts 0."""
    spark = df.sparkSession
    expected = spark.createDataFrame([(s,) for s in seasons], f"{by} string")
    counts = df.groupBy(by).agg(F.count("*").alias("observed"))
    return expected.join(counts, by, "left").select(
        F.lit("row_count").alias("gate"),
        F.col(by).alias("group"),
        F.coalesce("observed", F.lit(0)).cast("bigint").alias("observed"),
        F.coalesce("observed", F.lit(0)).between(lo, hi).alias("passed"),
    )


def gate_not_null(df: DataFrame, cols: Sequence[str] = ("team", "role"), by: str = "season") -> DataFrame:
    """No row of a group has a NULL in any of ``cols``."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    return df.groupBy(by).agg(F.count_if(any_null).alias("observed")).select(
        F.lit("not_null").alias("gate"), F.col(by).alias("group"), F.col("observed").cast("bigint"), (F.col("observed") == 0).alias("passed")
    )


def gate_distinct(df: DataFrame, col: str = "role", minimum: int = 3, by: str = "season") -> DataFrame:
    """At least ``minimum`` distinct non-NULL values per group, reported sorted."""
    return df.groupBy(by).agg(F.array_sort(F.collect_set(col)).alias("values")).select(
        F.lit("distinct_roles").alias("gate"),
        F.col(by).alias("group"),
        F.size("values").cast("bigint").alias("observed"),
        (F.size("values") >= minimum).alias("passed"),
        F.array_join("values", ", ").alias("detail"),
    )


def gate_unique(df: DataFrame, keys: Sequence[str], group: str) -> DataFrame:
    """No key occurs twice; observed = keys occurring more than once."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1)
    return dup.agg(F.count("*").alias("observed")).select(
        F.lit("unique_key").alias("gate"), F.lit(group).alias("group"), F.col("observed").cast("bigint"), (F.col("observed") == 0).alias("passed")
    )


def gate_references(child: DataFrame, parent: DataFrame, keys: Sequence[str], group: str) -> DataFrame:
    """Every distinct child key has a parent row."""
    orphans = child.select(*keys).distinct().join(parent.select(*keys).distinct(), list(keys), "left_anti")
    return orphans.agg(F.count("*").alias("observed")).select(
        F.lit("references").alias("gate"), F.lit(group).alias("group"), F.col("observed").cast("bigint"), (F.col("observed") == 0).alias("passed")
    )


def gate_coverage(metrics: DataFrame, minimum: float = 99.0) -> DataFrame:
    """Coverage = 100 * inserted / parsed (0 on empty input) and the id match rate."""
    h = metrics.where(F.col("source") == "history")
    cov = F.coalesce(F.try_divide(F.col("inserted") * 100.0, F.col("parsed")), F.lit(0.0))
    rate = F.coalesce(F.try_divide(F.col("matched") * 100.0, F.col("inserted")), F.lit(0.0))
    return h.select(
        F.lit("coverage").alias("gate"), cov.alias("coverage"), rate.alias("id_match_rate"), (cov >= minimum).alias("passed")
    )


def _gate_row(order: int, gate: str, observed, passed, detail):
    return F.struct(
        F.lit(order).alias("ord"), F.lit(gate).alias("gate"), observed.alias("observed"), passed.alias("passed"), detail.alias("detail")
    )


def verify_player_seasons(dim: DataFrame, season: str, lo: int = 450, hi: int = 650, minimum_roles: int = 3) -> DataFrame:
    """The four canonical gates of one season from one scan: per-key counts, then one global row."""
    per_key = (
        dim.where(F.col("season") == season)
        .groupBy("player_uid", "season")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.col("team").isNull() | F.col("role").isNull()).alias("nulls"),
            F.collect_set("role").alias("roles"),
        )
    )
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("dups"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("roles")))).alias("roles"),
    )
    no_detail = F.lit(None).cast("string")
    n_roles = F.size("roles").cast("bigint")
    return totals.select(
        F.inline(
            F.array(
                _gate_row(1, "row_count", F.col("rows"), F.col("rows").between(lo, hi), no_detail),
                _gate_row(2, "not_null", F.col("nulls"), F.col("nulls") == 0, no_detail),
                _gate_row(3, "distinct_roles", n_roles, n_roles >= minimum_roles, F.array_join("roles", ", ")),
                _gate_row(4, "unique_key", F.col("dups"), F.col("dups") == 0, no_detail),
            )
        )
    ).select("ord", "gate", F.lit(season).alias("group"), "observed", "passed", "detail")
