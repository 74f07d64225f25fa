"""The corpus pipeline from end to end on small made-up documents."""

import os
import random

import corpus_pipeline
from pitchlake.llm import byte_bpe
from pitchlake.llm.queries import drop_copies, drop_near_copies, drop_toxic

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
#: Extra columns with names that the stages use, or once used, themselves.
EXTRA = ("_id", "_hash", "_extra", "_copies", "_toxicity", "score", "rest", "copies", "size", "row", "other_0", "_", "none", "_words", "id", "n")


def _folder(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(30, 90))) for _ in range(60)]
    texts += [f"{t} vile rotten slur" for t in texts[:30]]  # stands for toxic text
    rows = [(i, t, f"s{i % 4}") for i, t in enumerate(texts)]
    long = " ".join(rng.choice(words) for _ in range(900))
    rows += [(90, texts[40], "s1"), (91, long, "s2"), (92, long + " end", "s2"), (93, None, "s1"), (94, "", None), (95, texts[41] + " x y", None)]
    rows += [rows[50], rows[50], (None, texts[42] + " z", "s0")]
    docs = spark.createDataFrame([(i, t, s, *(f"{c}{i}" for c in EXTRA)) for i, t, s in rows], "doc_id long, text string, source string, " + ", ".join(f"`{c}` string" for c in EXTRA))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(60 <= i < 90)) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path), spark.read.parquet(f"{tmp_path}/documents.parquet"), rows


def test_pipeline_keeps_extra_columns(spark, tmp_path):
    root, docs, rows = _folder(spark, tmp_path)
    tokens = corpus_pipeline.run(spark, root)
    assert set(tokens.columns) == {"doc_id", "source", "ids", *EXTRA}
    found = byte_bpe.decode(tokens, RANKS).collect()
    texts = {i: t for i, t, _ in rows}
    assert len({r.doc_id for r in found}) > 40
    for r in found:
        assert all(r[c] == f"{c}{r.doc_id}" for c in EXTRA)
        assert r.decoded.decode() == texts[r.doc_id] and "slur" not in texts[r.doc_id]
    kept = {r.doc_id for r in found}
    assert 40 not in kept and 92 not in kept  # of equal texts the last stays, of similar ones the first


def test_stages_do_their_work_and_take_empty_tables(spark, tmp_path):
    root, docs, rows = _folder(spark, tmp_path)
    clean = drop_toxic(spark, docs, root)
    assert clean.columns == docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(str(i) for i, t, _ in rows if "slur" not in (t or ""))
    owners = {}
    for i, t, _ in rows:
        owners[t or ""] = max(owners.get(t or "", -1), -1 if i is None else i)
    assert sorted(-1 if r.doc_id is None else r.doc_id for r in drop_copies(spark, docs, root).collect()) == sorted(owners.values())
    near = [r.doc_id for r in drop_near_copies(spark, docs, root).collect()]
    assert len(near) == len(set(near)) and 91 in near and 92 not in near
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0, name
