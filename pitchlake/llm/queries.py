"""The operators of this package applied to whole tables below a folder.

Every function takes a session and the folder with the Parquet tables ``documents``,
``pages``, ``embeddings``, ``benchmark`` and ``labels``, and returns the digest of the operator's result
that its docstring names.  Tokenizer files come from the folder TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.llm import byte_bpe, decontamination, exact_dedup, filter_audit, html_text, lexical_search, mixing, neighbours, repeated_passages, simhash, token_store, toxicity, url_filter
from pitchlake.session import new_run_root, written_table


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> F.Column:
    """A third of the documents, by their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id that links lead to."""
    found = simhash.near_duplicates(_table(spark, root, "documents"), shingle_words=4, max_bits=4)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = _table(spark, root, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page's url."""
    pages = _table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_score")


def repeated_passage_digests(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document an earlier one already has, and a hash of what stays."""
    found = repeated_passages.remove_repeats(_table(spark, root, "documents"), length=50)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest found of every fiftieth vector, among all others."""
    found = neighbours.nearest(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def byte_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every text encoded and decoded again: token count and hashes of ids and bytes."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    docs = _table(spark, root, "documents").select("doc_id", "text")
    tokens = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixed_words(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources takes, and where it first comes."""
    docs = _table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.taken_words(docs, "size").select("doc_id", "size", "source_size", "target", "taken", "slot")


def stored_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Writes all texts as token shards with an index, and reads every document back by key."""
    folder = f"{new_run_root(spark, 'token-store')}/store"
    docs = _table(spark, root, "documents").select("doc_id", "text")
    token_store.write_store(docs, folder, _tokenizer("word_bpe_49k.json"), end_id=2)
    found = token_store.stored_documents(docs, folder, digest=True)
    return found.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def _toxicity_model(spark: SparkSession, root: str) -> toxicity.ToxicityModel:
    """A model of the labelled documents that are not held out."""
    labels = _table(spark, root, "labels").select("doc_id", "toxic").where(~_held_out())
    return toxicity.train(_table(spark, root, "documents").select("doc_id", "text"), labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; held-out documents had no part in the training."""
    scored = toxicity.score(_table(spark, root, "documents").select("doc_id", "text"), _toxicity_model(spark, root))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    found = exact_dedup.copy_groups(_table(spark, root, "documents"), keep="largest")
    return found.withColumnRenamed("id", "doc_id")


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five quality filters (A: short, B: repetitive, C: capitals, D: symbols, E: copies)
    remove from each source at every step of every order, and how much of it was labelled good or toxic."""
    docs = _table(spark, root, "documents").select("doc_id", "source", F.coalesce("text", F.lit("")).alias("text"))
    marks = _table(spark, root, "labels").select("doc_id", (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic"))
    text, words = F.col("text"), filter_audit.text_words(F.col("text"))
    filters = [filter_audit.few_words(words), filter_audit.repetitive(words), filter_audit.shouting(text), filter_audit.holds_symbols(text)]
    cells = filter_audit.cell_counts(docs, F.coalesce("source", F.lit("")), filters, marks)
    return filter_audit.interactions(cells, "ABCDE", ["good_lost", "toxic_lost"])


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.best_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"), k=10)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document stand in benchmark items too, and in which."""
    found = decontamination.benchmark_hits(_table(spark, root, "documents"), _table(spark, root, "benchmark"), window=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, h: n + h["end"] - h["start"])
    names = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


# Stages of the corpus pipeline: each takes what the stage before kept.  Documents need the
# columns doc_id, text and source; all others may have any names and pass through unchanged.


def _plain(docs: DataFrame) -> DataFrame:
    """The documents with other columns renamed, so that none has a name that a stage uses."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"other_{i}" for i, c in enumerate(docs.columns)))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject.

    Every row is judged by its own text, repeated rows alike; a NULL text counts as empty."""
    return toxicity.score(_plain(docs), _toxicity_model(spark, root)).where("score < 0.7").drop("score").toDF(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each distinct text, the one with the largest doc_id.

    NULL and empty texts are one text, and NULL ids come last.  Of rows that repeat id and text one stays."""
    return exact_dedup.text_owners(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    NULL ids come first here, and texts without words are near duplicates of each other.  Of rows
    that repeat id and text one stays."""
    # ids may be NULL or repeated with other texts, so the text's hash belongs to the key
    key = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    groups = simhash.near_duplicates(docs.select(key.alias("key"), "text"), id_col="key", shingle_words=4, max_bits=4)
    keys = groups.groupBy("id").agg(F.max(F.col("id") != F.col("component")).alias("extra"), F.count("*").alias("n"))
    keys = written_table(keys.where("extra OR n > 1").select("id.*", "extra").withColumnRenamed("doc_id", "id"), "near-copies")
    rows = _plain(docs)
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("text_hash"))
    # rows that repeat both id and text share a key, so one of them is picked by itself
    repeated = rows.join(keys.where("NOT extra"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return rows.join(keys, same, "left_anti").unionByName(repeated).toDF(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents mixed to the sources' target weights, in mixed order; some come twice, some not at all.

    Texts that are NULL or have no words add nothing to a mix and never come.  Documents without
    a source are a source of their own; equal rows are taken one after the other."""
    return mixing.mixed_documents(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mixed documents as token ids, with everything else about them.

    NULL and empty texts have no ids; equal rows are encoded alike."""
    return byte_bpe.encode(docs, _tokenizer("byte_bpe_50k.tiktoken"))
