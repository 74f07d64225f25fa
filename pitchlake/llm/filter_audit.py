"""How document filters act together: what each removes in every order of applying them.

A document fails some of the filters; the set it fails is its cell.  The documents of a
part are counted per cell, which gives a tensor with one axis of length two (passes,
fails) for each filter.  Every question about an order is a contraction of that tensor:
along each axis it takes those that pass, those that fail, or all.  So the documents
are read once, and all orders follow from a few counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlake.session import written_table

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)


def few_words(words: Column, least: int = 200) -> Column:
    return F.size(words) < least


def repetitive(words: Column, least_percent: int = 50) -> Column:
    """Too few different words among all of them."""
    return 100 * F.size(F.array_distinct(words)) < least_percent * F.size(words)


def shouting(text: Column, most_percent: int = 2) -> Column:
    """Too many of the characters are capitals A-Z."""
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return 100 * capitals > most_percent * F.length(text)


def holds_symbols(text: Column) -> Column:
    return text.rlike(r"[#$%&*|]")


def text_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    space = " \t\n\x0b\f\r"
    trimmed = F.btrim(text, F.lit(space))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))


def cell_counts(docs: DataFrame, part: Column, filters: list[Column], marks: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(part, cell, counts): documents of each part by the filters they fail.

    Bit i of ``cell`` is set for those that fail ``filters[i]``, and one further bit for
    those whose text a document with a smaller id has too (NULL ids come last; NULL texts
    are empty).  ``counts`` starts with the number of documents, followed by the number for
    which each further column of ``marks`` is true; documents meet ``marks`` by ``id_col``,
    and of several rows with one id any may be true.

    Texts that are equal fail the same filters, so copies need no join: of each text the rows
    with the smallest id pass, and all others are what is left of the whole."""
    names = [c for c in marks.columns if c != id_col]
    marked = marks.groupBy(F.col(id_col).alias("key")).agg(*(F.max(c).alias(f"m{i}") for i, c in enumerate(names)))
    bits = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(filters)), F.lit(0))
    texts = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    rows = docs.select(texts.alias("text_hash"), F.col(id_col).alias("key"), part.alias("part"), bits.alias("cell")).join(marked, "key", "left")
    counted = F.array(F.lit(1).cast("long"), *(F.when(F.col(f"m{i}"), 1).otherwise(0).cast("long") for i in range(len(names))))
    ordered = F.struct(F.col("key").isNull().alias("none"), "key")
    rows = written_table(rows.select("text_hash", ordered.alias("id"), F.struct("part", "cell", counted.alias("counted")).alias("kind")), "filter-audit")

    # a third of all rows may have one text: rows are counted by id too before texts meet
    spread = rows.groupBy("text_hash", "id", "kind").agg(F.count("*").alias("n"))
    owners = spread.groupBy("text_hash", "id").agg(F.collect_list(F.struct("kind", "n")).alias("kinds"))
    first = owners.groupBy("text_hash").agg(F.min_by("kinds", "id").alias("kinds")).select(F.inline("kinds"))
    first = first.groupBy("kind").agg(F.sum("n").alias("first"))
    every = rows.groupBy("kind").agg(F.count("*").alias("n")).join(first, "kind", "left").fillna(0, ["first"])
    split = F.inline(F.array(F.struct(F.lit(0).alias("copy"), F.col("first").alias("n")), F.struct(F.lit(1 << len(filters)).alias("copy"), (F.col("n") - F.col("first")).alias("n"))))
    sums = [F.sum(F.col("n") * F.col("kind.counted")[i]) for i in range(1 + len(names))]
    return every.select("kind", split).groupBy("kind.part", (F.col("kind.cell") + F.col("copy")).alias("cell")).agg(F.array(*sums).alias("counts"))


def _selected(tensor: np.ndarray, choices: list[list[tuple[int, int]]]) -> np.ndarray:
    """The tensor's axes from the third on contracted by each list of choices: (part, measure, list)."""
    axes = ascii_lowercase[: tensor.ndim - 2]
    along = np.array(choices, np.int64).transpose(1, 0, 2)  # filter, list, passes or fails
    return np.einsum(f"YZ{axes},{','.join('X' + a for a in axes)}->YZX", tensor, *along, optimize="greedy")


def interactions(cells: DataFrame, names: str, measures: list[str]) -> DataFrame:
    """What every filter does at every step of every order, for each part.

    ``names`` has a letter for each filter, in the order of the cells' bits.  Columns: part,
    filter_order, step (from 1), kept (documents left after the step), removed (here), redundant
    (fail this filter, but were removed before), unique_fails (fail no other filter), shapley (what
    the filter removes, summed over all orders), and for each of ``measures`` the number removed
    here.  Steps that do nothing have zeros.  The number of orders grows fast: up to 7 filters."""
    n = len(names)
    orders = [(order, step) for order in permutations(range(n)) for step in range(n)]
    removed, kept, alone, failing = [], [], [], []
    for order, step in orders:
        before, this = order[:step], order[step]
        removed.append([PASS if i in before else FAIL if i == this else ALL for i in range(n)])
        kept.append([PASS if i in before or i == this else ALL for i in range(n)])
        alone.append([FAIL if i == this else PASS for i in range(n)])
        failing.append([FAIL if i == this else ALL for i in range(n)])
    this = np.array([order[step] for order, step in orders])
    labels = ["".join(names[i] for i in order) for order, _ in orders]

    def contract(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for low in range(0, len(part), 100):
                rows = part.iloc[low : low + 100]
                # the first filter is the lowest bit of a cell, and so the last axis
                flat = np.array([np.stack(c) for c in rows["counts"]], np.int64)
                tensor = flat.reshape(len(rows), *(2,) * n, -1).transpose(0, n + 1, *range(n, 0, -1))
                gone, left, only, fails = (_selected(tensor, c) for c in (removed, kept, alone, failing))
                total = np.stack([gone[:, 0, this == i].sum(axis=1) for i in range(n)], axis=1)
                out = {
                    "part": np.repeat(rows["part"].to_numpy(), len(orders)),
                    "filter_order": labels * len(rows),
                    "step": np.tile([step + 1 for _, step in orders], len(rows)).astype(np.int32),
                    "kept": left[:, 0].ravel(),
                    "removed": gone[:, 0].ravel(),
                    "redundant": (fails - gone)[:, 0].ravel(),
                    "unique_fails": only[:, 0].ravel(),
                    "shapley": total[:, this].ravel(),
                }
                yield pd.DataFrame(out | {name: gone[:, i].ravel() for i, name in enumerate(measures, 1)})

    none = F.array(*[F.lit(0).cast("long")] * (1 + len(measures)))
    found = cells.groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("cell", "counts"))).alias("found"))
    tensors = found.select("part", F.transform(F.sequence(F.lit(0), F.lit((1 << n) - 1)), lambda c: F.coalesce(F.try_element_at("found", c), none)).alias("counts"))
    columns = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, shapley long"
    return tensors.mapInPandas(contract, ", ".join([columns, *(f"{m} long" for m in measures)]))
