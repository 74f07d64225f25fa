"""Page text, url verdicts, byte tokens and toxicity on small made-up rows."""

import os

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlake.llm import byte_bpe, html_text, token_store, toxicity, url_filter

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# made-up texts, some of them odd on purpose
TEXTS = ["", None, "Don't stop, it's 12,5 km!", " a\n b  c\t\td' \x1c\x1f x\x85y　z \n", "naïve café 中文 😀😀 ​", "word " * 5000, "<|endoftext|> The THE the."]


@pytest.mark.parametrize(
    "page,text",
    [
        (None, ""),
        ("", ""),
        ("<p>a &lt; b &amp;amp; c&nbsp;&nbsp;d</p>", "a < b &amp; c d"),
        ("<nav><a href='/'>Home</a></nav><main><h1>Tea</h1><p>Boil <b>fresh</b> wat<i>er</i>.<p>Wait.</main><footer>Imprint</footer>", "Tea Boil fresh water. Wait."),
        (
            "<div class='menu'><a>Start</a><a>Shop</a></div><div class='post'><h2>Rain</h2><p>It rained for nine days without a break.</p>"
            "<div class='ad'>Buy umbrellas now, only today and only here.</div><p>Then the sun came out again.</p></div>"
            "<div id='comments'><p>I liked that rain very much, more of it please.</p></div><script>var x = '<p>no</p>';</script>",
            "Rain It rained for nine days without a break. Then the sun came out again.",
        ),
        ("<article><p>unclosed <b>bold", "unclosed bold"),
        ("<div><button>Menu</div><article><p>Tea is hot.</p></article>", "Tea is hot."),
        ("<article><p>Tea <button>Share<p>is hot.</p><button>Top</button></article>", "Tea is hot."),
        ("<article><select><option>One<option>Two<p>Tea is hot.</p></article>", "Tea is hot."),
        ("<article><svg class='i'/><p>Tea <svg><g><text>cup</text></g></svg>is hot.</p></article>", "Tea is hot."),
        ("<article><p>Tea is <button><div>Share</div></button>hot.</p></article>", "Tea is hot."),
    ],
)
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_main_text_of_labelled_pages_and_deep_nesting():
    assert html_text.main_text("<div>" * 20_000 + "deep words" + "</div>" * 20_000) == "deep words"
    for page in html_text.PAGES:
        gold = page.partition("<!--main-->")[2].partition("<!--/main-->")[0]
        assert html_text.main_text(page) == html_text.main_text(f"<article>{gold}</article>") != ""


# made-up pages
FERRY = "The old ferry crossed the lake for the last time on Friday evening."
BELL = "Its captain rang the bell twice, and the whole village came down to the pier."
BOTH = f"<p>{FERRY}</p><p>{BELL}</p>"
MENU = "<nav><ul>" + "<li><a href='/'>Link</a></li>" * 40 + "</ul></nav>"
COMMENTS = (
    "<section id='comments' class='comments-area'><ol class='comment-list'><li class='comment'><article class='comment-body'>"
    f"<div class='comment-content'><p>{'I was there too and cried a lot that day. ' * 12}</p></div></article></li></ol></section>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<main><div class='layout no-sidebar'>{BOTH}</div></main>",
        f"<main><div class='content-with-sidebar'>{BOTH}</div></main>",
        f"<main><div class='entry-content links'>{BOTH}</div></main>",
        f"<main><article class='post type-post tag-popular comments-open'>{BOTH}</article></main>",
        f"<body class='home no-sidebar'><div class='site has-sidebar'><article>{BOTH}</article></div></body>",
        f"<div id='page' class='site'><header class='site-header'>{MENU}</header><div class='content-area with-sidebar'><main class='site-main'>"
        f"<article class='post category-news tag-comments'><div class='entry-content'>{BOTH}</div><footer class='entry-footer'>Tagged lake</footer></article>"
        f"{COMMENTS}</main></div><aside id='secondary' class='widget-area sidebar'><h2>Recent posts</h2></aside></div>",
        f"<form id='aspnetForm'><div class='header'>{MENU}</div><div id='main'>{BOTH}</div><div class='footer'>All rights reserved by us.</div></form>",
        f"<div class='navbar'>{MENU}</div><div class='row'><div class='col-8'>{BOTH}</div><div class='col-4 sidebar'><p>Seven boats to see this year.</p></div></div>",
        f"<table><tr><td class='menu'><a>Home</a><a>News</a></td><td>{BOTH}</td></tr></table>",
        f"<div class='sidebar-layout'><div class='page-content'>{BOTH}</div></div>",
        f"<div class='modal-page popup'><div id='story'>{BOTH}</div></div>",
        f"<div class='header-fixed'><div class='main'>{BOTH}</div></div>",
        f"<div class='siteHeader'>{MENU}</div><div class='articleBody'>{BOTH}</div><div class='relatedPosts'><div class='post'>Another trip</div></div>",
        f"<div class='content'><p>{FERRY}</p></div>{MENU}<div class='content'><p>{BELL}</p></div>",
        f"<article>{BOTH}</article>{COMMENTS}<footer>Imprint</footer>",
        f"<div>{BOTH}</div>{COMMENTS}<footer>Imprint</footer>",
        f"<article>{BOTH}<a " + " ".join(f'a{i}="x"' for i in range(1000)),
        f"<article>{BOTH}" + "<a href=\"x' " * 10_000,
    ],
)
def test_main_text_is_kept_in_any_layout(page):
    assert html_text.main_text(page) == f"{FERRY} {BELL}"


def test_page_texts_keep_other_columns(spark):
    pages = spark.createDataFrame([(1, BOTH, "a"), (1, BOTH, "a"), (2, None, None)], "page_id long, html string, words string")
    assert sorted(map(tuple, html_text.extract_main_text(pages).collect()), key=str) == [(1, "a", f"{FERRY} {BELL}")] * 2 + [(2, None, "")]
    assert html_text.extract_main_text(pages.limit(0)).count() == 0


def test_url_verdicts(spark):
    rows = [
        ("https://www.Example.NET/en/5?x=1", "www.example.net", "/en/5", "example.net/en/", "allow"),
        ("https://example.net/fr/5", "example.net", "/fr/5", "net/", "block"),
        ("http://m.example.com/de/#a/b", "m.example.com", "/de/", "example.com/de/", "block"),
        ("http://casino.org/fr/", "casino.org", "/fr/", "org/fr/", "allow"),
        ("http://internet/x", "internet", "/x", None, "allow"),
        ("http://super-casino-bonus.example.com/en/1", "super-casino-bonus.example.com", "/en/1", None, "block"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    made = spark.createDataFrame([(r[0], "clash") for r in rows], "url string, host string")
    got = url_filter.judge_urls(made).select("url", "host", "path", "rule", "verdict").collect()
    assert [tuple(r) for r in got] == rows


# made-up hosts to judge; none of their names is in the training table
GOOD_HOSTS = """
lakeside-library stamp-collectors village-bakery old-maps-archive jazz-evenings bird-watching-club mountain-huts rural-schools
city-tramways poets-corner glass-makers river-ferries organic-farms violin-lessons planetarium-south marathon-training
school-dinners quiet-gardens antique-clocks harbour-museum cheese-dairy students-orchestra wooden-toys sailing-weather
parliament-watch bus-timetables volcano-research knitting-patterns open-lectures family-doctors
""".split()
BAD_HOSTS = """
royal-casino-club vegas-slots-online bet-and-win-big sportsbook-king poker-room-bonus lottery-winner-now pills-express
viagra-discounter online-pharma-cheap porn-central sexy-webcams xxx-movies-free escorts-tonight nude-celebs adult-dating-zone
spam-machine seo-link-network adserver-global popup-tracker click-tracking-ads malware-drop phishing-kit-login
warez-world keygen-crack replica-handbags payday-cash free-jackpot-spins hot-singles-hookup steroids-shop crypto-doubler-scam
""".split()


def test_url_classifier_judges_names_it_has_not_seen():
    table = " ".join((*url_filter.ALLOWED, *url_filter.BLOCKED))
    assert not [h for h in GOOD_HOSTS + BAD_HOSTS if h in table]
    model = url_filter.UrlClassifier(url_filter.ALLOWED, url_filter.BLOCKED)
    blocked = {h for h in GOOD_HOSTS + BAD_HOSTS if model.score(f"www.{h}.example", "/en/7") >= 0.8}
    hits = len(blocked & set(BAD_HOSTS))
    assert hits / len(blocked) >= 0.9 and hits / len(BAD_HOSTS) >= 0.8


def test_byte_tokens_equal_tiktoken_and_decode_to_the_same_bytes(spark):
    with open(RANKS, "rb") as f:
        plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(f.read()), special_tokens={})
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids int")
    encoded = byte_bpe.encode(docs, RANKS, offsets_col="ends")
    for r in byte_bpe.decode(encoded, RANKS).collect():
        text = TEXTS[r.doc_id] or ""
        assert r.ids == plain.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
        assert (r.ends[-1] if r.ends else 0) == len(text.encode())
    assert byte_bpe.decode(byte_bpe.encode(docs.limit(0), RANKS), RANKS).count() == 0


def test_token_store_round_trip(spark, tmp_path):
    plain = Tokenizer.from_file(WORDS)
    plain.encode_special_tokens = True
    rows = [*((10 * i, t) for i, t in enumerate(TEXTS)), (10, "again"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    token_store.write_store(docs, str(tmp_path / "store"), WORDS, end_id=2)
    got = token_store.stored_documents(docs.select("doc_id"), str(tmp_path / "store")).collect()
    want, start = [], 0
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((i, start, len(ids), ids))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want
    unknown = spark.createDataFrame([(5,), (999,)], "doc_id long")
    assert token_store.stored_documents(unknown, str(tmp_path / "store")).count() == 0


def test_perfect_hash_gives_each_key_its_own_slot():
    a, b = np.random.default_rng(1).integers(0, 2**63, (2, 5000)).astype(np.uint64)
    found = token_store.PerfectHash.of(a, b).slots(a, b)
    assert sorted(found) == list(range(5000))


def test_toxicity_learns_and_survives_odd_input(spark):
    # made-up texts: a few harsh words mark the toxic ones
    harsh, calm = ["blockhead", "nitwit", "dunce"], ["river", "lantern", "garden", "window", "paper", "morning"]
    rng = np.random.default_rng(2)
    rows = []
    for i in range(600):
        words = list(rng.choice(calm, 20)) + ([rng.choice(harsh)] if i % 3 == 0 else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    train = docs.where("doc_id < 400").select("doc_id", "toxic").unionByName(spark.createDataFrame([(None, 1), (1, None), (2, 5)], "doc_id long, toxic int"))
    model = toxicity.train(docs.select("doc_id", "text"), train)
    test = docs.where("doc_id >= 400").withColumn("score", F.lit("clash"))
    assert all((r.score >= 0.7) == (r.toxic == 1) for r in toxicity.score(test, model).collect())
    assert toxicity.score(spark.createDataFrame([(None,), ("",)], "text string"), model).where("score < 0.7").count() == 2
    empty = toxicity.train(docs.select("doc_id", "text"), train.limit(0))
    assert 0 <= empty.score(b"anything") < 0.7
