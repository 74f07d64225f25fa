"""Reading the raw input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "quote_rows",
    "stat_rows",
    "match_ratings",
    "rosters",
    "lineups",
    "fixtures",
    "alias_links",
    "rule_sets",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of ``root`` (``<root>/<name>.parquet``)."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_schema(spark: SparkSession, root: str, name: str):
    return read_table(spark, root, name).schema
