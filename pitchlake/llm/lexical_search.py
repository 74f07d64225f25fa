"""Ranked search for the documents that match a set of queries best, by weighted terms.

A term's worth in a document grows with its occurrences there and shrinks with the
document's length and with the number of documents that have the term.

Documents are indexed in small shards.  A shard has a posting list for each term, in
document order, with a range-maximum table: the greatest impact within any range of
documents is found in two look-ups.  A query starts with the whole shard as one interval
of documents.  The sum of its terms' greatest impacts there bounds the score of every
document in it.  The interval with the greatest bound is split at the document with the
greatest single impact, which is scored, until no interval can hold a document better
than the k-th found.  A task takes what it found in one shard as the bar for the next.

Only terms of the queries are indexed.  Queries are answered in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlake.llm.arrow import texts
from pitchlake.llm.words import hash_filter, may_occur, word_blocks, word_hashes
from pitchlake.session import written_table

#: Intervals that a query looks at in one step, and postings up to which one is scored whole.
STEP, SMALL = 128, 64


def _term_counts(text: bytes, known: np.ndarray | None) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of terms with repeats; the hashes of those that may be known, and how often each occurs."""
    n, kept = 0, [np.empty(0, np.uint64)]
    for words in word_blocks(text):
        hashes = word_hashes(words)
        n += hashes.size
        kept.append(hashes if known is None else hashes[may_occur(known, hashes)])
    return n, *np.unique(np.concatenate(kept), return_counts=True)


def _query_terms(queries: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(query, id, term, n): every query's terms with their repeats; ``query`` numbers the rows."""
    rows = queries.select(F.monotonically_increasing_id().alias("query"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [_term_counts(t, None)[1:] for t in texts(part["text"])]
            row = pa.array(np.repeat(np.arange(len(found)), [t.size for t, _ in found]))
            terms, n = (np.concatenate([*(f[i] for f in found), np.empty(0, np.uint64)]).astype(np.uint64).view(np.int64) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([part["query"].take(row), part["id"].take(row), pa.array(terms), pa.array(n)], ["query", "id", "term", "n"])

    return rows.mapInArrow(run, f"query long, id {rows.schema['id'].dataType.simpleString()}, term long, n long")


def _shards(docs: DataFrame, known: np.ndarray, shard_docs: int, shard_postings: int = 1 << 21) -> DataFrame:
    """One row per shard: its documents by id with their numbers of terms, and the postings by term.

    ``doc`` and ``n`` hold the place of the document and the occurrences for every posting."""
    sent = docs.sparkSession.sparkContext.broadcast(known)  # 16 MB at most
    count = pa.list_(pa.struct([("term", pa.int64()), ("docs", pa.int32())]))
    names = ["with_terms", "all_terms", "ids", "sizes", "terms", "doc", "n"]

    def pack(ids: list[int], held: list[tuple]) -> pa.RecordBatch:
        order = np.argsort(np.array(ids, np.int64), kind="stable")
        held = [held[i] for i in order]
        sizes = np.array([h[0] for h in held], np.int64)
        doc = np.repeat(np.arange(len(held), dtype=np.int32), [h[1].size for h in held])
        term, n = np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held]).astype(np.int32)
        by_term = np.argsort(term, kind="stable")
        terms, docs_with = np.unique(term, return_counts=True)
        listed = [{"term": t, "docs": d} for t, d in zip(terms.view(np.int64).tolist(), docs_with.tolist())]
        packed = [np.array(ids, np.int64)[order], sizes, doc[by_term], n[by_term]]
        ids_, sizes_, doc_, n_ = (pa.array([p.tobytes()], pa.binary()) for p in packed)
        return pa.RecordBatch.from_arrays([pa.array([int((sizes > 0).sum())]), pa.array([int(sizes.sum())]), ids_, sizes_, pa.array([listed], count), doc_, n_], names)

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, postings = [], [], 0
        for part in parts:
            for i, text in zip(part["id"].to_pylist(), texts(part["text"])):
                ids.append(i)
                held.append(_term_counts(text, sent.value))
                postings += held[-1][1].size
                if len(ids) >= shard_docs or postings >= shard_postings:
                    yield pack(ids, held)
                    ids, held, postings = [], [], 0
        if ids:
            yield pack(ids, held)

    return docs.mapInArrow(run, "with_terms long, all_terms long, ids binary, sizes binary, terms array<struct<term: long, docs: int>>, doc binary, n binary")


class PostingIndex:
    """The posting lists of one shard, one after the other, with their range-maximum table."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, docs_with: np.ndarray, doc: np.ndarray, impact: np.ndarray):
        self.ids, self.terms, self.doc, self.impact = ids, terms, doc, impact
        self.ends = np.cumsum(docs_with)
        self.starts = self.ends - docs_with
        self.keys = np.repeat(np.arange(terms.size), docs_with) * np.int64(ids.size) + doc
        # row j: where the greatest impact of the 2**j postings from each on is
        self.most = [np.arange(doc.size, dtype=np.int32)]
        while 2 << (len(self.most) - 1) <= docs_with.max(initial=0):
            last, half = self.most[-1], 1 << (len(self.most) - 1)
            a, b = last[:-half], last[half:]
            self.most.append(np.where(impact[a] >= impact[b], a, b))
        self.table = np.zeros((len(self.most), doc.size), np.int32)
        for row, most in zip(self.table, self.most):
            row[: most.size] = most

    def greatest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place of the greatest impact among the postings from ``low`` to before ``high``, where there are any."""
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        a, b = self.table[level, np.minimum(low, self.doc.size - 1)], self.table[level, np.maximum(high - (1 << level), 0)]
        return np.where(self.impact[a] >= self.impact[b], a, b)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` greatest (scores, ids) of ``best`` and the shard's documents that score above 0."""
        slot = np.minimum(np.searchsorted(self.terms, terms), self.terms.size - 1)
        here = self.terms[slot] == terms if self.terms.size else np.zeros(terms.size, bool)
        slot, weights = slot[here], weights[here][:, None]
        if not slot.size:
            return best
        base = slot[:, None] * np.int64(self.ids.size)
        # an interval: its first document, and for every term the range of its postings
        first, low, high = np.zeros(1, np.int64), self.starts[slot][:, None], self.ends[slot][:, None]
        while first.size:
            top = self.greatest(low, high)
            worth = np.where(high > low, self.impact[top] * weights, 0)
            bound = worth.sum(axis=0)
            bar, last = (best[0][-1], best[1][-1]) if best[0].size == k else (0, -1)
            # equal scores go to the smaller id, so an equal bound is of use only before the last id found
            open_ = np.flatnonzero((bound > bar) | ((bound == bar) & (bar > 0) & (self.ids[np.minimum(first, self.ids.size - 1)] < last)))
            if not open_.size:
                break
            if open_.size > STEP:
                now = np.argpartition(-bound[open_], STEP)[:STEP]
                rest = np.delete(open_, now)
                now = open_[now]
            else:
                now, rest = open_, open_[:0]
            few = (high[:, now] - low[:, now]).sum(axis=0) <= SMALL
            whole, cut = now[few], now[~few]
            found = [self._scores(low[:, whole], high[:, whole], weights)]
            if cut.size:
                # the document with the greatest single worth divides the interval
                which = worth[:, cut].argmax(axis=0)
                at = self.doc[top[which, cut]]
                place = np.searchsorted(self.keys, base + at)
                hit = (place < high[:, cut]) & (self.doc[np.minimum(place, self.doc.size - 1)] == at)
                after = place + hit
                found.append((np.where(hit, self.impact[np.minimum(place, self.doc.size - 1)] * weights, 0).sum(axis=0), at))
                first = np.concatenate([first[rest], first[cut], at + 1])
                low, high = np.hstack([low[:, rest], low[:, cut], after]), np.hstack([high[:, rest], place, high[:, cut]])
            else:
                first, low, high = first[rest], low[:, rest], high[:, rest]
            best = _merged(k, best, *((s, self.ids[d]) for s, d in found))
        return best

    def _scores(self, low: np.ndarray, high: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(scores, documents) of all documents with postings in the ranges."""
        n = (high - low).ravel()
        at = np.repeat(low.ravel() - np.cumsum(n) + n, n) + np.arange(n.sum())
        docs, which = np.unique(self.doc[at], return_inverse=True)
        worth = self.impact[at] * np.repeat(np.broadcast_to(weights, low.shape).ravel(), n)
        scores = np.zeros(docs.size, np.int64)
        np.add.at(scores, which, worth)
        return scores, docs


def _merged(k: int, *found: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    scores, ids = (np.concatenate(c) for c in zip(*found))
    scores, ids = scores[scores > 0], ids[scores > 0]
    if found[0][0].size == k:
        some = scores >= found[0][0][-1]
        scores, ids = scores[some], ids[some]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def impacts(n: np.ndarray, size: np.ndarray, docs: int, terms: int) -> np.ndarray:
    """Worth of ``n`` occurrences in a document of ``size`` terms, among ``docs`` documents with ``terms`` terms.

    Whole numbers up to 1,000,000: more occurrences add less and less, and a document three
    times as long as the mean needs two and a half times as many."""
    length = 100 - 75 + (75 * size * docs) // terms
    return (1_000_000_000 * n.astype(np.int64)) // (1000 * n.astype(np.int64) + 8 * length)


def best_matches(
    docs: DataFrame,
    queries: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    query_id_col: str = "item_id",
    query_text_col: str = "text",
    k: int = 10,
    shard_docs: int = 8192,
    block_queries: int = 1000,
) -> DataFrame:
    """(item_id, rank, doc_id, score), under the given names: the ``k`` best documents of every query.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z as a-z; a term that
    a query repeats counts as often.  Only scores above 0 are returned, equal ones by ascending id.
    Documents need a whole number as id; those without one take no part, and neither do texts
    that are NULL or have no terms.  Repeated rows are ranked each by itself, on both sides."""
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = written_table(_query_terms(queries, query_id_col, query_text_col), "query-terms")
    shards = written_table(_shards(rows, hash_filter(asked.select("term").distinct(), "term"), shard_docs), "posting-lists")
    total = shards.agg(F.sum("with_terms").alias("docs"), F.sum("all_terms").alias("terms")).first()
    n_docs, n_terms = total.docs or 0, max(total.terms or 0, 1)

    frequency = shards.select(F.inline("terms")).groupBy("term").agg(F.sum("docs").alias("df"))
    rarity = F.floor(1000 * F.log((2.0 * n_docs + 2) / (2.0 * F.col("df") + 1)))
    weighted = asked.join(frequency, "term").select("query", "term", (rarity * F.col("n")).alias("weight")).where("weight > 0")
    blocks = max(1, -(-asked.select("query").distinct().count() // block_queries))
    packed = weighted.groupBy("query").agg(F.array_sort(F.collect_list(F.struct("term", "weight"))).alias("terms"))
    packed = packed.groupBy(F.pmod(F.xxhash64("query"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("query", "terms")).alias("queries"))
    packed = written_table(packed, "query-blocks")

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        none = (np.empty(0, np.int64), np.empty(0, np.int64))
        for part in parts:
            for row in range(part.num_rows):
                one = {name: part[name][row] for name in part.schema.names}
                ids, sizes = (np.frombuffer(one[c].as_py(), np.int64) for c in ("ids", "sizes"))
                doc, n = (np.frombuffer(one[c].as_py(), np.int32) for c in ("doc", "n"))
                terms = one["terms"].values
                index = PostingIndex(ids, terms.field("term").to_numpy().view(np.uint64), terms.field("docs").to_numpy(), doc, impacts(n, sizes[doc], n_docs, n_terms))
                for query in one["queries"].as_py():
                    own = np.array([(t["term"], t["weight"]) for t in query["terms"]], np.int64)
                    best[query["query"]] = index.search(own[:, 0].view(np.uint64), own[:, 1], k, best.get(query["query"], none))
        for query, (scores, ids) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(ids.size, query)), pa.array(ids), pa.array(scores)], ["query", "id", "score"])

    pairs = shards.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(packed, "block")
    found = pairs.mapInArrow(search, "query long, id long, score long")
    # the limit on the rank also applies before the shuffle, so few rows of each task reach a query's
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = asked.select("query", F.col("id").alias(query_id_col)).distinct()
    return ranked.join(names, "query").select(query_id_col, "rank", F.col("id").alias(id_col), "score")
