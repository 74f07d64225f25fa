"""Mixes sources of documents to target weights with a low-discrepancy schedule.

Every source gets a target size.  Its documents, in a shuffled order, form an endless
stream of words that repeats when it ends; the first ``target`` words are what the mix
takes, cut into blocks of equal size.  The schedule decides when each block comes:
slot i of the mix has the i-th van der Corput point (the binary digits of i, mirrored
behind the point), the sources share the unit interval by their number of blocks, and
the source in whose part the point falls provides the slot: its k-th slot takes its
k-th block.  A document comes in the slot of the block where it begins.  So every stretch
of the mix, long or short, holds the sources close to their weights.

Running totals, which would put a whole source into one task, are taken within small
chunks and over the chunks' sums.  A block's slot follows from its number alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.session import written_table

CHUNKS = 4096
#: Borders between sources are rounded to so many binary digits, so that all sums below are exact.
POINT_BITS = 50


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most_repeats: float = 2.0) -> DataFrame:
    """(source, source_no, source_size, target) from one row (source, source_size) per source.

    Sources in code point order, NULL last, weigh ``weights`` in turn.  Together they
    get ``share`` times all words; none gets over ``most_repeats`` times its own, and
    what is cut off goes to the others by weight until none is above.

    Sources reach their cap in the order of cap per weight, so the level at which the
    sharing ends is the first that the next source's cap still holds."""
    turn = Window.orderBy(F.col("source").isNull(), "source")
    numbered = sizes.select("source", "source_size", F.row_number().over(turn).alias("source_no"))
    weight = F.element_at(F.array(*(F.lit(float(x)) for x in weights)), (F.col("source_no") - 1) % len(weights) + 1)
    rows = numbered.withColumn("w", weight).withColumn("cap", F.col("source_size") * float(most_repeats))
    before = Window.orderBy(F.col("cap") / F.col("w"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = rows.withColumn("level", left / (F.sum("w").over(everything) - F.coalesce(F.sum("w").over(before), F.lit(0.0))))
    fits = F.when(F.col("level") * F.col("w") <= F.col("cap"), F.struct(F.col("cap") / F.col("w"), "source_no", "level"))
    level = F.min(fits).over(everything)["level"]
    target = F.least("cap", F.coalesce(level * F.col("w"), F.col("cap")))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def _running(rows: DataFrame, order: list, size: str, out: str) -> DataFrame:
    """Adds the sum of ``size`` over the rows of the source before this one, by ``chunk`` and ``order``."""
    sums = rows.groupBy("source_no", "chunk").agg(F.sum(size).alias("_size"))
    chunks = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.select("source_no", "chunk", F.coalesce(F.sum("_size").over(chunks), F.lit(0)).alias("_base"))
    inner = Window.partitionBy("source_no", "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(bases, ["source_no", "chunk"]).withColumn(out, F.col("_base") + F.coalesce(F.sum(size).over(inner), F.lit(0))).drop("_base")


def block_slots(block: np.ndarray, low: np.ndarray, high: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The slot of each block of a source that has the part from low / blocks to high / blocks.

    That is the ``block``-th i, from 0 on, whose van der Corput point lies in this part.  Its
    binary digits are found from the top: the points of a run of 2**b slots lie evenly, so the
    number of them within the part is known without looking at each."""
    one = float(1 << POINT_BITS)
    low, high = (np.round(x / blocks * one) / one for x in (low, high))
    left, slot, point = block.astype(np.int64), np.zeros(block.size, np.int64), np.zeros(block.size)
    # twice as many slots as blocks are enough, four times with rounded borders
    for b in range(int(blocks.max(initial=1)).bit_length() + 1, -1, -1):
        run = float(1 << b)
        below = [np.clip(np.ceil((x - point) * run), 0, run) for x in (low, high)]
        within = (below[1] - below[0]).astype(np.int64)
        later = left >= within
        left -= np.where(later, within, 0)
        slot += np.where(later, 1 << b, 0)
        point += np.where(later, 0.5 / run, 0.0)
    return slot


def _slot_of(word: Column, block_words: int) -> Column:
    """The slot of the block that holds this word of the source's stream."""

    @F.pandas_udf("long")
    def slot(*columns: pd.Series) -> pd.Series:
        return pd.Series(block_slots(*(c.to_numpy(np.float64) for c in columns)))

    return slot(F.floor(word / block_words), "first_block", F.col("first_block") + F.ceil(F.col("words_taken") / block_words), "all_blocks")


def _placed(
    docs: DataFrame,
    size: Column,
    source_col: str = "source",
    order_col: str = "doc_id",
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: float = 2.0,
    block_words: int = 100,
    seed: int = 7,
) -> DataFrame:
    """The documents' places in their source's stream.

    Every row of ``docs`` as a struct ``row``, with size, start (the words before it),
    source_size, target, words_taken (the target as a whole number), and the source's place
    among all blocks of the mix: first_block and all_blocks.  The shuffled order depends on
    ``order_col``, size and ``seed`` only, so reruns agree."""
    size = F.coalesce(size.cast("long"), F.lit(0))
    sized = docs.select(F.struct(*docs.columns).alias("row"), F.col(source_col).alias("source"), size.alias("size"), F.xxhash64(F.lit(seed), order_col, size).alias("shuffled"))
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(sizes, weights, share, most_repeats).withColumn("words_taken", F.round("target").cast("long"))
    blocks = F.ceil(F.col("words_taken") / block_words)
    first = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    plan = written_table(
        plan.select("*", F.coalesce(F.sum(blocks).over(first), F.lit(0)).alias("first_block"), F.sum(blocks).over(Window.partitionBy()).alias("all_blocks")),
        "mix-plan",
    )
    known = plan.withColumnRenamed("source", "known_source")
    rows = sized.join(known, F.col("source").eqNullSafe(F.col("known_source"))).drop("source", "known_source")
    return _running(rows.withColumn("chunk", F.pmod("shuffled", F.lit(CHUNKS))), ["shuffled", "size"], "size", "start")


def taken_words(docs: DataFrame, size_col: str, block_words: int = 100, **options) -> DataFrame:
    """``docs`` with source_size, target, taken and slot.

    ``taken`` counts the words that the mix takes of the row, with repeats; ``slot`` is the
    place in the mix where it first comes, NULL if it never does.  Rows of size 0 or NULL are
    never taken.  Columns that already have these names are replaced."""
    placed = _placed(docs, F.col(size_col), block_words=block_words, **options)
    passes = F.floor(F.col("words_taken") / F.col("source_size"))
    rest = F.col("words_taken") - passes * F.col("source_size") - F.col("start")
    taken = F.when(F.col("size") > 0, passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, "size"))).otherwise(0).cast("long")
    rows = placed.withColumn("taken", taken).withColumn("_slot", _slot_of(F.col("start"), block_words))
    made = {"source_size": F.col("source_size"), "target": F.col("target"), "taken": F.col("taken"), "slot": F.when(F.col("taken") > 0, F.col("_slot"))}
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c not in made]
    return rows.select(*kept, *(v.alias(k) for k, v in made.items()))


def mixed_documents(docs: DataFrame, text_col: str = "text", block_words: int = 100, **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``, in the order of the schedule: a row
    for each pass that takes a document.  Every text is whole: the document at which a source's
    target is reached comes if the source then ends nearer to its target than without it.

    Texts that are NULL or have no words never come.  Rows without a source are a source of their
    own.  Equal rows follow each other in their source.  Columns may have any names."""
    placed = _placed(docs, word_count(F.col(text_col)), block_words=block_words, **options)
    most = F.ceil(F.col("words_taken") / F.col("source_size")) - 1
    passes = placed.where("size > 0 AND words_taken > 0").withColumn("pass", F.explode(F.sequence(F.lit(0), most.cast("int"))))
    low = F.col("start") + F.col("pass") * F.col("source_size")
    rows = passes.withColumn("low", low).where("2 * (words_taken - low) >= size")
    rows = rows.withColumn("slot", _slot_of(F.col("low"), block_words))
    # documents that begin in one block are of one source, and stay in its order
    ordered = rows.repartitionByRange("slot", "low").sortWithinPartitions("slot", "low")
    return ordered.select(*(F.col("row")[c].alias(c) for c in docs.columns))
