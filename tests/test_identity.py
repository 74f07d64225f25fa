"""Names, uids, fuzzy matching and alias components against brute-force versions."""

import functools
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from pitchlake.functions.name_ranking import NameBlock, token_set_ratio as tokens_ratio
from pitchlake.functions.names import name_key, player_uid
from pitchlake.functions.similarity import lcs_length, token_set_ratio, trigram_bound
from pitchlake.operators import matching as MT
from pitchlake.plans import identity
from pitchlake.sources.tables import read_table
from tests.helpers import data_dir


def py_key(name: str) -> str:
    folded = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return " ".join(sorted(folded.lower().split()))


def py_lcs(a: str, b: str) -> int:
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[-1]))
        prev = cur
    return prev[-1]


def py_ratio(a: str, b: str) -> float:
    ta, tb = set(a.lower().split()), set(b.lower().split())
    if not ta or not tb:
        return 0.0
    inter = " ".join(sorted(ta & tb))
    sa, sb = " ".join(sorted(ta - tb)), " ".join(sorted(tb - ta))
    if inter and (not sa or not sb):
        return 100.0

    def r(x, y):
        return 200.0 * py_lcs(x, y) / (len(x) + len(y))

    ia = (inter + " " + sa).strip()
    ib = (inter + " " + sb).strip()
    if not inter:
        return r(sa, sb)
    return max(r(inter, ia), r(inter, ib), r(ia, ib))


@pytest.mark.parametrize(
    "name,key",
    [("Élio Marsàn", "elio marsan"), ("Orso De Lunghi", "de lunghi orso"), ("  Vinci   Taddeo ", "taddeo vinci"), ("   ", "")],
)
def test_name_keys(spark, name, key):
    assert spark.createDataFrame([(name,)], "n string").select(name_key(F.col("n"))).first()[0] == key


@pytest.mark.parametrize(
    "name,uid",
    [("Szczesny", "0034e9f88d4196fd"), ("Rui Patricio", "4877f67f8857e4d0"), ("Radu I.", "18050c218e0ef117"), ("D'ambrosio", "2fc090439129c2b8")],
)
def test_uids(spark, name, uid):
    assert spark.createDataFrame([(name,)], "n string").select(player_uid(F.col("n"))).first()[0] == uid


def test_letters_with_several_base_characters(spark):
    """Composed and decomposed spellings of made-up names get the key of their canonical decomposition."""
    names = ["김 민준", "각 힣 가", "কো ದೋ", "Éa 박"]
    spelled = names + [unicodedata.normalize("NFD", n) for n in names]
    got = {r.n: r.k for r in spark.createDataFrame([(n,) for n in spelled], "n string").select("n", name_key(F.col("n")).alias("k")).collect()}
    assert got == {n: py_key(n) for n in spelled}


def test_uid_ignores_accents_case_order_and_padding(spark):
    names = ["Rossi Marco", "marco  ROSSI", "Marcò Rossi"]
    uids = {r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(player_uid(F.col("n"))).collect()}
    assert len(uids) == 1


def test_name_keys_match_python_on_all_feed_names(spark):
    root = data_dir("odd")
    rows = identity.normalize_names(spark, root).collect()
    assert rows and all(r["name_key"] == py_key(r["name"]) for r in rows)


def test_lcs_and_ratio_match_python(spark):
    # made-up strings for the test, including one beyond the 62-character bit width
    pairs = [("retegui", "roberto sergi"), ("abcab", "xabyb"), ("", "x"), ("a b c", "c b a"), ("ab " * 30, "ba " * 25),
             ("marco rossi", "rossi marco jr"), ("lautaro", "lautaaro"), ("x" * 70, "y" + "x" * 68)]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select(lcs_length(F.col("a"), F.col("b")).alias("l"), token_set_ratio(F.col("a"), F.col("b")).alias("r")).collect()
    for (a, b), row in zip(pairs, got):
        assert row["l"] == py_lcs(a, b)
        assert row["r"] == pytest.approx(py_ratio(a, b))


def test_similarity_join_equals_all_pairs(spark):
    root = data_dir("sf0.001")
    left = [r[0] for r in spark.read.parquet(f"{root}/match_ratings.parquet").select("name").where("name is not null").distinct().collect()]
    right = [r[0] for r in identity._kept_anchor_all(spark, root).select("name").distinct().collect()]
    want = {(a, b): py_ratio(a, b) for a in left for b in right}
    want = {k: v for k, v in want.items() if v >= 85}
    got = {(r[0], r[1]): r[2] for r in identity.similarity_join(spark, root).collect()}
    assert set(got) == set(want)
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_resolve_fuzzy_against_all_pairs(spark):
    root = data_dir("sf0.001")
    records = spark.createDataFrame(
        [("p", 1, "Marco Rossi"), ("p", 2, "Rossi Marko"), ("p", 3, "Zzz Qqq")], "path string, row_no int, name string"
    )
    cands = spark.createDataFrame([("Marco Rossi", "u1"), ("Marco Bianchi", "u2"), ("Luca Rossi", "u3")], "name string, player_uid string")
    got = {r["row_no"]: r for r in MT.resolve_fuzzy(records, cands, 85.0).collect()}
    assert got[1]["player_uid"] == "u1" and got[1]["best_score"] == 100.0
    best2 = max(py_ratio("Rossi Marko", c) for c in ("Marco Rossi", "Marco Bianchi", "Luca Rossi"))
    assert got[2]["best_score"] == pytest.approx(best2)
    assert got[3]["player_uid"] is None and got[3]["best_score"] == pytest.approx(max(py_ratio("Zzz Qqq", c) for c in ("Marco Rossi", "Marco Bianchi", "Luca Rossi")))


def test_ranking_scores_few_pairs_and_misses_none():
    # made-up names, two of them longer than a machine word
    rng = random.Random(6)
    syllables = ["ma", "ro", "lu", "ca", "ssi", "bi", "an", "chi", "ño", "de", "la", "ver", "ti", "go", "nel"]
    names = sorted({" ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(1, 3))) for _ in range(3000)})
    names += ["maro " * 5 + "x" * 60, "y" * 70]
    tokens = [sorted(set(n.split())) for n in names]
    block = NameBlock(names, tokens)
    asked = rng.sample(names, 60) + ["zzz", "maro lussi", names[-2] + "x", ""]
    for name in asked:
        own = sorted(set(name.split()))
        want = sorted((-tokens_ratio(own, t), n) for n, t in zip(names, tokens))[:3]
        assert [(n, -s) for s, n in want] == [(n, pytest.approx(s)) for n, s in block.best(own, 3)]
    assert block.scored < len(asked) * len(names) / 4  # names of so few syllables are all alike


def test_names_sharing_a_first_name_are_mostly_not_scored():
    # made-up names with few first names
    rng = random.Random(8)
    syllables = ["ma", "ro", "lu", "ca", "ssi", "bi", "an", "chi", "de", "ver", "ti", "go", "nel", "pu", "fe", "zo"]
    firsts = ["marco", "luca", "j.", "alessandro"]
    names = sorted({f"{rng.choice(firsts)} {''.join(rng.choices(syllables, k=3))}" for _ in range(2000)})
    tokens = [sorted(set(n.split())) for n in names]
    block = NameBlock(names, tokens)
    asked = tokens[::40] + [["alessandro", "j."]]
    for own in asked:
        want = sorted((-tokens_ratio(own, t), n) for n, t in zip(names, tokens))[:3]
        assert [(n, -s) for s, n in want] == [(n, pytest.approx(s)) for n, s in block.best(own, 3)]
    assert block.scored < len(asked) * len(names) / 8


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_review_queue_equals_all_pairs(spark, folder):
    """Every record's best candidates, below the threshold as well."""
    root = data_dir(folder)
    candidates = identity.match_candidates(spark, root).collect()
    ratio, want = functools.lru_cache(None)(py_ratio), {}
    fuzzy = identity.resolve_fuzzy(spark, root).collect()
    assert fuzzy
    for r in fuzzy:
        ranked = sorted((-ratio(r.name, c.name), c.name, c.player_uid) for c in candidates)
        assert (r.best_score, r.candidate_name) == (pytest.approx(-ranked[0][0]), ranked[0][1])
        assert r.player_uid == (ranked[0][2] if -ranked[0][0] >= 85 else None)
        if r.player_uid is None:
            want |= {(r.path, r.row_no, i + 1): (c[1], c[2], pytest.approx(-c[0])) for i, c in enumerate(ranked[:3])}
    got = {(r.path, r.row_no, r.rank): (r.candidate_name, r.candidate_uid, r.score) for r in identity.review_queue(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("threshold", [80.0, 85.0, 90.0, 100.0])
def test_similarity_join_at_other_thresholds(spark, threshold):
    # made-up names: the first pair scores exactly 90
    left = ["abcdefghij", "marco rossi", "rossi", "anna", "x" * 70]
    right = ["abdefghijc", "rossi marco", "marko rossi", "anne", "x" * 69 + "y", "bruno"]
    want = {(a, b) for a in left for b in right if py_ratio(a, b) >= threshold}
    made = [spark.createDataFrame([(n,) for n in names], "name string") for names in (left, right)]
    assert {(r[0], r[1]) for r in MT.similarity_join(*made, threshold).collect()} == want


def test_joining_names_shuffles_no_pairs(spark):
    """Pairs grow much faster than names; those below the threshold have to stay within a task."""
    made = [spark.createDataFrame([(n,) for n in names], "name string") for names in (["marco rossi"], ["rossi marco"])]
    plan = MT.similarity_join(*made)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("CoGroups")[0]


def test_identity_components_equal_union_find(spark):
    root = data_dir("odd")
    links = spark.read.parquet(f"{root}/alias_links.parquet").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in links:
        a, b = ("k", r["source"], r["source_key"]), ("u", r["player_uid"].strip().lower())
        parent[find(a)] = find(b)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    want = {}
    for members in groups.values():
        uids = sorted(m[1] for m in members if m[0] == "u")
        keys = [m for m in members if m[0] == "k"]
        for u in uids:
            want[u] = (uids[0], len(uids), len(keys))
    got = {r["player_uid"]: (r["cluster"], r["size"], r["keys"]) for r in identity.identity_components(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_prefix_filtered_candidates_miss_no_pair(spark, folder):
    """Every pair sharing a token or enough trigrams is a candidate (checked over all pairs)."""
    root = data_dir(folder)
    l = MT._names(read_table(spark, root, "match_ratings").select("name"), "left")
    r = MT._names(identity._kept_anchor_all(spark, root).select("name"), "right")
    got = MT.candidate_pairs(l, r, 85.0).select("left_name", "right_name")
    la, lb = F.col("left_len"), F.col("right_len")
    shared = F.size(F.array_intersect("left_grams", "right_grams"))
    every = l.crossJoin(r).where(
        (F.size(F.array_intersect("left_tokens", "right_tokens")) > 0)
        | ((shared >= trigram_bound(la, lb, 85.0)) & (F.lit(200.0) * F.least(la, lb) >= F.lit(85.0) * (la + lb)))
    ).select("left_name", "right_name")
    assert got.count() == every.count()
    assert every.exceptAll(got).count() == 0
