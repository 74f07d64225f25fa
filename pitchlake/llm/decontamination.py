"""Finds passages of benchmark items in documents, by winnowing.

Every text is read as a sequence of words.  Of each ``window`` consecutive words the
run of a few words (the gram) with the least hash is kept as a fingerprint.  Equal
windows keep equal grams, so any window that a document shares with an item gives
both the same fingerprint: no shared span of that length or more goes unseen.
Fingerprints meet in a join, and each hit is extended word by word to both sides;
what is then shorter than a window is no match.

Items with fewer words than a window have to occur whole.  They are winnowed by
their own length, and so are all documents, once for each such length.

A bitmap of bounded size with the items' fingerprints lets the tasks that read the
documents drop most of theirs before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.arrow import batches, texts
from pitchlake.llm.words import LETTERS, hash_filter, may_occur, word_blocks, word_hashes
from pitchlake.session import written_table


def gram_words(length: int) -> int:
    """Words in a gram for windows of ``length`` words: long enough that few other texts have it."""
    return max(1, length * 4 // 5)


def winnowed(hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the grams that are the least of some window, the first if several are equal."""
    size = gram_words(length)
    if hashes.size < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    grams = np.full(hashes.size - size + 1, length, np.uint64)
    for i in range(size):
        grams = (grams ^ hashes[i : i + grams.size]) * np.uint64(0x9E3779B97F4A7C15)
        grams ^= grams >> np.uint64(29)
    windows = np.lib.stride_tricks.sliding_window_view(grams, length - size + 1)
    at = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return at, grams[at]


def _fingerprints(rows: DataFrame, window: int, lengths: list[int] | None = None, known: np.ndarray | None = None) -> DataFrame:
    """For every row (row, id, text) one with its number of words, and one for each fingerprint.

    A fingerprint has its length of window, its gram, the position of its first word, and
    the words around it as far as a window reaches, ``before`` of them in front of the gram.
    Without ``lengths``, texts are benchmark items, winnowed by the window or their own length.
    With ``known``, only fingerprints that may occur there are returned."""
    sent = rows.sparkSession.sparkContext.broadcast(known)  # 16 MB at most
    kinds = f"row long, id {rows.schema['id'].dataType.simpleString()}, n_words long, length int, gram long, at long, around string, before int"

    def found(row: int, own_id, text: bytes) -> Iterator[tuple]:
        first, held = 0, []
        for words in word_blocks(text) if lengths else [text.translate(LETTERS).split()]:
            held += words
            hashes = word_hashes(held)
            for length in lengths or [min(window, len(held))] * bool(held):
                at, grams = winnowed(hashes, length)
                if sent.value is not None:
                    some = may_occur(sent.value, grams)
                    at, grams = at[some], grams[some]
                side = length - gram_words(length)
                for i, gram in zip(at.tolist(), grams.view(np.int64).tolist()):
                    start = max(0, i - side)
                    yield row, None, None, length, gram, first + i, b" ".join(held[start : i + length]), i - start
            # windows may reach from one block into the next
            kept = min(len(held), window - 1)
            first += len(held) - kept
            held = held[len(held) - kept :]
        yield row, own_id, first + len(held), None, None, None, None, None

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            rest = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string(), pa.int32()]
            schema = pa.schema([*part.schema][:2] + [pa.field(n, t) for n, t in zip(("n_words", "length", "gram", "at", "around", "before"), rest)])
            numbered = zip(part["row"].to_pylist(), part["id"].to_pylist(), texts(part["text"]))
            yield from batches((out for row in numbered for out in found(*row)), schema)

    return rows.mapInArrow(run, kinds)


def _numbered(texts_: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return texts_.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))


def _agreeing(a: Column, b: Column) -> Column:
    """How many elements the beginnings of two arrays have in common."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    differs = F.array_position(same, False)
    return F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")


def _extended(hits: DataFrame) -> DataFrame:
    """Hits with the range of words (start, end) that document and item have in common around
    the gram; only those that hold a whole window."""
    sides = []
    for text, before in (("around", "before"), ("item_around", "item_before")):
        words = F.split(text, " ")
        sides.append((F.reverse(F.slice(words, F.lit(1), F.col(before))), F.slice(words, F.col(before) + 1, F.size(words))))
    back, ahead = (_agreeing(a, b) for a, b in zip(*sides))
    ranged = hits.select("*", back.alias("back"), ahead.alias("ahead")).where("back + ahead >= length")
    return ranged.withColumn("start", F.col("at") - F.col("back")).withColumn("end", F.col("at") + F.col("ahead"))


def _merged(ranges: DataFrame) -> DataFrame:
    """(row, hits): ranges that touch or overlap become one."""
    order = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = ranges.withColumn("begins", F.when(F.col("start") <= reached, 0).otherwise(1))
    runs = begins.withColumn("run", F.sum("begins").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    spans = runs.groupBy("row", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("hits"))


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
) -> DataFrame:
    """(id, n_words, hits, items): one row per row of ``docs``.

    ``hits`` lists the ranges of words (start, end) that lie in an occurrence of ``window``
    consecutive words of an item, or of a whole shorter item; ``items`` the ids of all items
    found so, in order.  Words are runs of digits, letters and all characters beyond ASCII;
    A-Z count as a-z.  NULL texts and texts without words neither have nor give hits.  Items
    that repeat an id count once, and those without an id mark words but are not listed.
    Repeated documents are judged each by itself."""
    items = written_table(_fingerprints(_numbered(benchmark, item_id_col, item_text_col), window), "benchmark-fingerprints")
    grams = items.where("gram IS NOT NULL")
    lengths = sorted(r.length for r in grams.select("length").distinct().collect())  # one per number of words up to a window
    # an empty benchmark still needs the documents' words counted
    found = written_table(_fingerprints(_numbered(docs, id_col, text_col), window, lengths or [window], hash_filter(grams, "gram")), "document-fingerprints")

    place = ["length", "gram", "around", "before"]
    contexts = grams.select("length", "gram", F.col("around").alias("item_around"), F.col("before").alias("item_before"), "row")
    different = contexts.drop("row").distinct()
    hits = _extended(found.where("gram IS NOT NULL").select("row", "at", *place).join(different, ["length", "gram"]))
    hits = written_table(hits.select("row", "start", "end", "length", "gram", "item_around", "item_before").distinct(), "benchmark-hits")

    names = items.where("n_words IS NOT NULL AND id IS NOT NULL").select(F.col("row").alias("item"), F.col("id").alias("item_id"))
    owners = contexts.withColumnRenamed("row", "item").join(names, "item").drop("item").distinct()
    links = hits.drop("start", "end").distinct().join(owners, ["length", "gram", "item_around", "item_before"])
    listed = links.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    spans = _merged(hits.select("row", "start", "end").distinct())
    every = found.where("n_words IS NOT NULL").select("row", "id", "n_words")
    none = F.array().cast
    joined = every.join(spans, "row", "left").join(listed, "row", "left")
    return joined.select(
        "id",
        "n_words",
        F.coalesce("hits", none(spans.schema["hits"].dataType)).alias("hits"),
        F.coalesce("items", none(listed.schema["items"].dataType)).alias("items"),
    )
