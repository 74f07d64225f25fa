"""Turns raw documents into a mixed, de-duplicated, tokenized training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.llm import queries
from pitchlake.session import written_table

STAGES = [
    ("toxicity", queries.drop_toxic),
    ("exact dedup", queries.drop_copies),
    ("near dedup", queries.drop_near_copies),
    ("source mixing", queries.mix_sources),
    ("tokens", queries.encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to the table ``documents``; each stage's result is written and reread."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
