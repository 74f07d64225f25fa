"""Benchmark passages, ranked search and the filter audit against brute force on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from pitchlake.llm import decontamination, filter_audit, lexical_search
from pitchlake.llm.words import LETTERS, word_blocks

RNG = random.Random(13)
VOCABULARY = ["".join(RNG.choice("abcdefgéß") for _ in range(RNG.randint(1, 6))) for _ in range(150)]


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _text(n):
    return " ".join(RNG.choice(VOCABULARY) for _ in range(n))


def _tables(spark):
    passages = [_text(n) for n in (40, 25, 12, 10, 9, 3, 1)]
    items = [*enumerate(passages), (7, None), (8, ""), (9, "?!"), (10, passages[0]), (10, _text(14)), (None, passages[1]), (11, "the " * 30)]
    docs = [(i, _text(RNG.randint(0, 90))) for i in range(30)]
    docs += [(30 + i, f"{_text(5)}, {p.upper() if i % 2 else p.replace(' ', '-')}. {_text(5)}") for i, p in enumerate(passages)]
    docs += [(40, " ".join(passages[0].split()[7:17])), (41, " ".join(passages[0].split()[7:16])), (42, "The THE the " * 9), (43, passages[0] + " " + passages[0])]
    docs += [(44, None), (45, ""), (46, "\n\t"), (47, docs[3][1]), (47, docs[3][1]), (3, _text(8)), (None, passages[2]), (48, _text(3000) + " " + passages[1])]
    # extra columns with names that the operators use themselves
    return docs, items, *(
        spark.createDataFrame(rows, f"{key} long, text string").withColumns({c: F.lit("x") for c in ("row", "id", "gram", "term", "query", "score", "part", "kind")})
        for rows, key in ((docs, "doc_id"), (items, "item_id"))
    )


def test_benchmark_hits_equal_a_search_for_every_window(spark):
    docs, items, docs_table, items_table = _tables(spark)
    windows = defaultdict(set)
    for item, text in items:
        words = _words(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i : i + size])].add(item)
    want = []
    for doc, text in docs:
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        want.append((doc, len(words), sorted(hit), sorted(found - {None})))
    got = [(r.id, r.n_words, [i for s, e in r.hits for i in range(s, e)], r["items"]) for r in decontamination.benchmark_hits(docs_table, items_table).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert sum(len(w[3]) > 0 for w in want) > 10


def test_benchmark_hits_of_empty_tables(spark):
    _, _, docs, items = _tables(spark)
    assert decontamination.benchmark_hits(docs.limit(0), items).count() == 0
    unmarked = decontamination.benchmark_hits(docs, items.limit(0)).collect()
    assert len(unmarked) == docs.count() and not any(r.hits or r["items"] for r in unmarked)


def test_winnowing_finds_every_shared_span():
    rng = np.random.default_rng(3)
    for length in (1, 2, 5, 10, 13):
        span = rng.integers(0, 2**63, length, dtype=np.uint64)
        grams = [set(decontamination.winnowed(np.r_[rng.integers(0, 9, n).astype(np.uint64), span, rng.integers(0, 9, 20).astype(np.uint64)], length)[1]) for n in (3, 17)]
        assert set(decontamination.winnowed(span, length)[1]) <= grams[0] & grams[1]


def test_word_blocks_cut_no_word():
    text = ("Ab,c é9 " * 40 + "x" * 100 + " end").encode()
    for block in (1, 7, 64, 10_000):
        assert [w for part in word_blocks(text, block) for w in part] == text.translate(LETTERS).split()


def test_best_matches_equal_a_full_scoring(spark):
    docs, items, docs_table, items_table = _tables(spark)
    counts = [(i, Counter(_words(t))) for i, t in docs if i is not None]
    frequency = Counter(t for _, c in counts for t in c)
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(frequency_ for _, c in counts for frequency_ in c.values())
    want = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            length = 25 + 75 * c.total() * n_docs // n_terms
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency[t] + 1))) for t in c}
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * length)) for t in _words(text) if t in c), doc))
        want += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:5], 1)]
    for options in ({}, {"shard_docs": 7, "block_queries": 2}):
        got = lexical_search.best_matches(docs_table, items_table, k=5, **options).collect()
        assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert lexical_search.best_matches(docs_table.limit(0), items_table).count() == 0
    assert lexical_search.best_matches(docs_table, items_table.limit(0)).count() == 0


def test_search_by_intervals_finds_the_best_of_a_large_shard():
    rng = np.random.default_rng(8)
    held = [np.sort(rng.choice(5000, n, replace=False)) for n in (4000, 900, 300, 40, 2)]
    doc, sizes = np.concatenate(held).astype(np.int32), np.array([h.size for h in held])
    impact, weights = rng.integers(1, 50, doc.size), np.array([2, 5, 9, 40, 3])
    index = lexical_search.PostingIndex(np.arange(5000) * 3, np.arange(5, dtype=np.uint64), sizes, doc, impact)
    scores = np.bincount(doc, impact * np.repeat(weights, sizes), 5000).astype(int)
    want = sorted((-s, 3 * d) for d, s in enumerate(scores.tolist()) if s)[:10]
    none = (np.empty(0, np.int64), np.empty(0, np.int64))
    got = index.search(np.arange(5, dtype=np.uint64), weights, 10, none)
    assert list(zip((-got[0]).tolist(), got[1].tolist())) == want


def test_filter_interactions_equal_filtering_step_by_step(spark):
    texts = [_text(RNG.randint(0, 12)) for _ in range(40)] + ["a a a a a b", "A B C", "x # y", None, "", " \t", "a a a a a b"]
    docs = [(i, RNG.choice(["web", "books", "", None]), t) for i, t in enumerate(texts + texts[:15])]
    docs += [(None, "web", texts[0]), (None, "web", "alone"), (None, "books", "alone"), (5, "web", texts[5]), (500, None, texts[5])]
    marks = [(i, i % 3 == 0) for i in range(0, 60, 2)] + [(4, True), (4, None), (None, True), (999, True)]
    first = {}
    for i, _, text in docs:
        first[text or ""] = min(first.get(text or "", math.inf), math.inf if i is None else i)

    def fails(i, text):
        words = text.split()
        failed = {
            "A": len(words) < 5,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": "#" in text,
            "E": first[text] < (math.inf if i is None else i),
        }
        return {name for name, value in failed.items() if value}

    good = {i for i, m in marks if m and i is not None}
    parts = defaultdict(list)
    for i, part, text in docs:
        parts[part].append((fails(i, text or ""), i in good))
    want, removed_by = {}, Counter()
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, name in enumerate(order, 1):
                gone, left = [r for r in left if name in r[0]], [r for r in left if name not in r[0]]
                failing = sum(name in f for f, _ in rows)
                want[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(f == {name} for f, _ in rows), sum(g for _, g in gone)]
                removed_by[part, name] += len(gone)

    table = spark.createDataFrame(docs, "doc_id long, source string, text string").withColumn("key", F.lit(1)).withColumn("m0", F.lit(1))
    text = F.coalesce("text", F.lit(""))
    words = filter_audit.text_words(text)
    filters = [filter_audit.few_words(words, 5), filter_audit.repetitive(words), filter_audit.shouting(text), filter_audit.holds_symbols(text)]
    cells = filter_audit.cell_counts(table, F.col("source"), filters, spark.createDataFrame(marks, "doc_id long, good boolean"))
    found = filter_audit.interactions(cells, "ABCDE", ["good_lost"]).collect()
    assert {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost] for r in found} == want
    assert len(found) == len(want) and all(r.shapley == removed_by[r.part, r.filter_order[r.step - 1]] for r in found)
    none = filter_audit.cell_counts(table.limit(0), F.col("source"), filters, spark.createDataFrame([], "doc_id long, good boolean"))
    assert filter_audit.interactions(none, "ABCDE", ["good_lost"]).count() == 0
