"""Duplicates, repeats, neighbours and mixing against brute force on small made-up rows."""

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pitchlake.llm import exact_dedup, mixing, neighbours, queries, repeated_passages, simhash

RNG = random.Random(11)
WORDS = ["".join(RNG.choice("abcdefghij") for _ in range(RNG.randint(2, 8))) for _ in range(400)]


def _text(n):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


def _documents():
    passage, long = _text(30), _text(800)
    rows = [(i, _text(RNG.randint(0, 60))) for i in range(40)]
    rows += [(40, None), (41, ""), (42, rows[3][1]), (43, rows[3][1]), (44, _text(5) + " " + passage + " " + _text(9)), (45, _text(8) + passage)]
    rows += [(46, long), (47, long + " end"), (48, long.replace(long.split()[5], "other", 1)), (49, "é" * 60), (50, "x" + "é" * 60), (3, _text(20)), (3, rows[3][1]), (None, rows[4][1])]
    return rows


def _fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    rows = _documents()
    prints = [_fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:  # spreads the least group number through all close pairs
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None) for g in set(group)}
    want = sorted((str(r[0]), p, least[g]) for r, p, g in zip(rows, prints, group))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((str(r.id), r.fingerprint % 2**64, r.component) for r in simhash.near_duplicates(docs).collect())
    assert got == want
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_near_group_stays_even_if_rows_repeat(spark):
    long, other = _text(800), _text(50)
    rows = [(1, long), (1, long), (2, long), (5, long + " end"), (7, other), (7, other), (None, _text(40)), (8, _text(40))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = queries.drop_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted({rows[0], rows[4], rows[6], rows[7]}, key=str)


def test_links_in_crowded_files_keep_everything_connected():
    rng = np.random.default_rng(4)
    centre = rng.integers(0, 2**63, dtype=np.uint64)
    prints = np.array([centre ^ np.uint64(sum(1 << int(b) for b in rng.choice(64, 3, replace=False))) for _ in range(300)], np.uint64)
    i, j = simhash._links_in_files(np.zeros(300, np.int64), prints, 4)
    assert (np.bitwise_count(prints[i] ^ prints[j]) <= 4).all()

    def parts(pairs):
        group = np.arange(300)
        for _ in range(300):
            before = group.copy()
            for a, b in pairs:
                group[a] = group[b] = min(group[a], group[b])
            if (before == group).all():
                return group.tolist()

    every = [(a, b) for a in range(300) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert parts(list(zip(i, j))) == parts(every)


def test_exact_copies(spark):
    rows = _documents()
    texts = defaultdict(list)
    for i, t in rows:
        texts[t or ""].append(i)
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, copies string")
    for keep, pick in (("largest", max), ("smallest", min)):
        got = exact_dedup.copy_groups(docs, keep=keep).collect()
        assert len(got) == len(rows) and sum(r.kept for r in got) == len(texts)
        of = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in texts.items()}
        for r in got:
            known = [i for i in of[r.text_sha256] if i is not None]
            assert r.keep_id == (pick(known) if known else None) and r.group_size == len(of[r.text_sha256])
    owners = exact_dedup.text_owners(docs).select(*docs.columns)
    assert owners.exceptAll(docs).count() == 0 and owners.count() == len(texts)


def test_trie_spills_by_subtree():
    keys = [RNG.randbytes(RNG.randint(0, 40)) for _ in range(500)] + [b"", b"a", b"ab", b"abc"] * 3
    trie, want = exact_dedup.PatriciaTrie(lambda a, b: a + b, most_bytes=5000), defaultdict(int)
    for key in keys:
        trie.insert(key, 1)
        want[key] += 1
    assert trie.spilled
    found = list(trie.items())
    assert dict(found) == want and len(found) == len(want)


def test_trie_spills_below_a_long_shared_beginning(monkeypatch):
    start, written = RNG.randbytes(10_000), []
    dump = exact_dedup.pickle.dump
    monkeypatch.setattr(exact_dedup.pickle, "dump", lambda item, file: (written.append(len(item[0])), dump(item, file)))
    keys = [start + RNG.randbytes(200) for _ in range(3000)] + [b"a" * n for n in range(1500)] + [start, start[:50]]
    RNG.shuffle(keys)
    trie = exact_dedup.PatriciaTrie(lambda a, b: a + b, most_bytes=200_000)
    for key in keys:
        trie.insert(key, 1)
    assert trie.spilled
    found = list(trie.items())
    assert len(found) == len(keys) and dict(found) == dict.fromkeys(keys, 1)
    assert sum(written) <= 2 * 3000 * 200 + 2 * sum(range(1500))  # the shared beginning is never written


def test_a_passage_in_very_many_documents_spreads_over_buckets(spark):
    passage = _text(30)
    rows = [(i, f"{_text(12)} {passage} {_text(12)}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(8)
    frequent = repeated_passages.frequent_anchors(docs, 50, 1 << 16)
    assert 1 <= np.bitwise_count(frequent).sum() <= frequent.size  # some, but few of all
    sent = repeated_passages._send_spans(docs, 16, 50, frequent, part_bytes=1 << 14).collect()
    open_spans = np.concatenate([s[~s["known"]] for s in (repeated_passages._unpacked(r.spans) for r in sent)])
    _, n = np.unique(repeated_passages._number(open_spans["anchor"]), return_counts=True)
    assert n.max() <= 300  # without cutting, 3000 at either end of the passage
    found = repeated_passages.remove_repeats(docs, "id", bucket_bytes=1 << 16).collect()
    for r in found:
        at = rows[r.id][1].index(passage)
        covered = any(x.start <= at and x.end >= at + len(passage) for x in r.removed)
        assert covered == (r.id > 0)


def test_repeated_passages_equal_brute_force(spark):
    rows, first = _documents(), {}
    for i, text in rows:
        data = (text or "").encode()
        for s in range(len(data) - 49 if i is not None else 0):
            first[data[s : s + 50]] = min(i, first.get(data[s : s + 50], i))
    want = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 49 if i is not None else 0):
            if first[data[s : s + 50]] < i:
                gone[s : s + 50] = b"\1" * 50
        want.append((str(i), len(data), sum(gone), bytes(b for b, g in zip(data, gone) if not g)))
    found = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), bucket_bytes=2000).collect()
    got = [(str(r.id), r.n_bytes, sum(x.end - x.start for x in r.removed), bytes(r.kept)) for r in found]
    assert sorted(got) == sorted(want)


def test_neighbours_find_the_nearest(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(600, 12))
    vectors[7] = vectors[8] = vectors[9]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (601, [0.0] * 12), (602, [float("nan")] * 12), (603, [None] * 12), (604, [1.0, 2.0]), (5, rows5 := vectors[5].tolist())]
    assert rows5
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 9, k=5, block_rows=250).orderBy("rank").collect():
        found[r.query_id].append((r.id, r.score))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(9, 600, 20):
        cosine = unit @ unit[q]
        best = [i for i in np.lexsort((np.arange(600), -np.round(cosine, 12))) if i != q][:5]
        hits += len({i for i, _ in found[q]} & set(best))
        assert all(abs(s - cosine[i]) < 1e-12 for i, s in found[q])
    assert hits / 150 >= 0.9 and [i for i, _ in found[9]][:2] == [7, 8]


def test_neighbours_of_tiny_and_huge_vectors_have_true_scores(spark):
    rng = np.random.default_rng(2)
    plain = rng.normal(size=(40, 6))
    size = 10.0 ** rng.choice([-300, -170, 0, 160, 300], 40)
    rows = [(i, (v * s).tolist()) for i, (v, s) in enumerate(zip(plain, size))]
    cosine = (unit := plain / np.linalg.norm(plain, axis=1)[:, None]) @ unit.T
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") < 10, k=3).collect()
    assert len(found) == 30
    for r in found:
        others = sorted((-cosine[r.query_id, j], j) for j in range(40) if j != r.query_id)
        assert others[r.rank - 1][1] == r.id and abs(r.score + others[r.rank - 1][0]) < 1e-12


def test_mix_reaches_its_targets(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("b", 300), ("a", 40), ("a", 60), (None, 500), ("c", 0), ("b", 700), ("d", 2000), ("d", 10), ("d", None)])]
    df = spark.createDataFrame(rows, "doc_id long, source string, size int")
    got = mixing.taken_words(df, "size", block_words=16).collect()
    # weights a 3, b 1, c 2, d 3, NULL 1; a is full at 200, c at 0, NULL and b and d share the rest
    want = {"a": 200.0, "b": (3610 * 1.5 - 200) / 5, "c": 0.0, "d": (3610 * 1.5 - 200) * 3 / 5, None: (3610 * 1.5 - 200) / 5}
    if want[None] > 1000:
        rest = 3610 * 1.5 - 200 - 1000
        want |= {None: 1000.0, "b": rest / 4, "d": rest * 3 / 4}
    taken = defaultdict(int)
    for r in got:
        assert abs(r.target - want[r.source]) < 1e-6 and 0 <= r.taken <= 2 * (r.size or 0)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - t) <= 1 for s, t in want.items())
    assert mixing.taken_words(df.limit(0), "size").count() == 0


def test_mixed_documents_keep_all_texts_whole(spark):
    docs = spark.createDataFrame([(i, f"s{i % 3}", " ".join(f"w{i}\t{k}" for k in range(i % 7))) for i in range(60)], "doc_id long, source string, text string")
    texts = {r.doc_id: r.text for r in docs.collect()}
    mixed = mixing.mixed_documents(docs).collect()
    assert all(r.text == texts[r.doc_id] for r in mixed)
    sized = mixing.taken_words(docs.withColumn("size", mixing.word_count(F.col("text"))), "size")
    targets = {r.source: r.target for r in sized.collect()}
    for source, target in targets.items():  # no text has over 6 words
        assert abs(sum(len(r.text.split()) for r in mixed if r.source == source) - round(target)) <= 3


def test_block_slots_are_the_points_of_each_part():
    parts = [0, 1, 8, 108, 333]  # first blocks of four sources, and the end
    points = [int(f"{i:012b}"[::-1], 2) / 4096 for i in range(4096)]
    for low, high in zip(parts, parts[1:]):
        want = [i for i, x in enumerate(points) if low / 333 <= x < high / 333][: high - low]
        blocks = np.arange(high - low, dtype=float)
        got = mixing.block_slots(blocks, *(np.full(blocks.size, float(x)) for x in (low, high, 333)))
        assert got.tolist() == want


def test_short_stretches_of_the_mix_hold_the_weights(spark):
    # three sources of equal size in the weights 3, 1, 2, each document as long as a block
    docs = spark.createDataFrame([(i, f"s{i % 3}", " ".join(["w"] * 10)) for i in range(3000)], "doc_id long, source string, text string")
    mixed = [r.source for r in mixing.mixed_documents(docs, share=1.0, block_words=10).collect()]
    assert len(mixed) == 3000
    for low in range(0, 2940, 7):
        for source, weight in (("s0", 3), ("s1", 1), ("s2", 2)):
            assert abs(mixed[low : low + 60].count(source) - 10 * weight) <= 5
    placed = mixing.taken_words(docs.withColumn("size", F.lit(10)), "size", share=1.0, block_words=10)
    firsts = [r.source for r in placed.where("slot IS NOT NULL").orderBy("slot").limit(600).collect()]
    assert [abs(firsts.count(s) - n) <= 8 for s, n in (("s0", 300), ("s1", 100), ("s2", 200))] == [True] * 3
