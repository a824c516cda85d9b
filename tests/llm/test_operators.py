"""The training-data operators on small rows made up here, odd ones included."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import jobs
from ledgerline.llm.chats import format_chats
from ledgerline.llm.components import connected_components
from ledgerline.llm.contamination import find_contamination
from ledgerline.llm.fingerprints import fingerprint_of, fit_lexicon, likeness_of
from ledgerline.llm.language_models import score_documents, target_texts
from ledgerline.llm.languages import fit_languages, language_of
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.pages import extract_pages
from ledgerline.llm.toxicity import fit_toxicity, toxicity_of
from ledgerline.llm.urls import Rule, judge_urls

DOCS = "doc_id long, text string, part string, score string, words string"


def documents(spark, texts):
    """Rows of doc_id and text, with other columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in texts], DOCS)


def prose(seed, n=60):
    random = np.random.default_rng(seed)
    return " ".join("".join(random.choice(list("abcdefgh"), 5)) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n"), (4, "A b."), (4, "A b."), (5, "ß" * 3000), (6, "word " * 4000)]


def test_near_duplicates_equal_brute_force(spark):
    base = prose(1, 100).split()
    texts = [*ODD, (50, " ".join(base)), (51, "  ".join(base).upper())]
    texts += [(60 + i, " ".join([*base[: 4 * i], "changed", *base[4 * i + 1 :]])) for i in range(20)]
    texts += [(90 + i, " ".join([*base[: 100 - 3 * i], *prose(i, 3 * i).split()])) for i in range(12)]
    sets = {}
    for i, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    rows = near_duplicates(documents(spark, texts)).collect()
    assert sorted(tuple(row) for row in rows) == sorted((i, len(sets[i]), group[i]) for i, _ in texts)
    assert near_duplicates(documents(spark, [])).count() == 0


def test_connected_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {row["node"]: row["component"] for row in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_contamination_marks_every_word_of_a_window(spark):
    item = prose(3, 20)
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, "Rare-Word"), (9, None), (None, "")], "item_id long, text string")
    texts = [*ODD, (20, f"{prose(4, 5)}, {item.upper()} {prose(5, 5)}"), (21, " ".join(item.split()[:12])), (22, "a rare; word b"), (23, " ".join(item.split()[3:16]))]
    rows = {row["doc_id"]: row for row in find_contamination(documents(spark, texts), benchmark).collect()}
    assert {i: (row["n_words"], row["n_hit"], row["n_items"], row["contaminated"]) for i, row in rows.items() if i >= 20} == {
        20: (30, 20, 1, True), 21: (12, 0, 0, False), 22: (4, 2, 1, True), 23: (13, 13, 1, True),
    }
    assert (rows[1]["n_words"], rows[1]["contaminated"]) == (0, False)
    assert find_contamination(documents(spark, texts), benchmark.limit(0)).count() == len(texts)
    assert find_contamination(documents(spark, []), benchmark).count() == 0


def test_languages(spark):
    # Made-up sentences of common words.
    english, german, french = "the house and the water of this town ", "das Haus und der Fluss mit einer Stadt ", "la maison et les eaux de cette ville "
    labelled = [(lang, " ".join(np.random.default_rng(i).permutation((text * 5).split()))) for lang, text in (("en", english), ("de", german), ("fr", french)) for i in range(15)]
    model = fit_languages(spark.createDataFrame([*labelled, (None, "x"), ("en", None)], "lang string, text string"))
    texts = documents(spark, [*ODD, (20, english), (21, german), (22, french), (23, "123 !?")])
    found = {row["doc_id"]: row["found"] for row in texts.select("doc_id", language_of(model, F.col("text")).alias("found")).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 20, 21, 22, 23)] == ["und", "und", "en", "de", "fr", "und"]
    assert all(0 <= x["score"] <= 1 for x in found.values())
    assert documents(spark, []).select(language_of(model, F.col("text"))).count() == 0


def test_toxicity_finds_unseen_spellings(spark):
    # "blarghead" is an insult made up for the test.
    texts = [(i, f"{prose(i, 40)} {'blarghead ' * (i % 2)}{prose(i + 1000, 40)}") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i, _ in texts] + [(900, None)], "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, texts), labels)
    new = documents(spark, [*ODD, (20, prose(5000, 300)), (21, f"{prose(5001, 300)} blargheads {prose(5002, 300)}")])
    found = {row[0]: row[1] for row in new.select("doc_id", toxicity_of(model, F.col("text"))).collect()}
    assert found[21] > 0.5 > found[20]
    assert all(0 <= score <= 1 for score in found.values())


def test_fingerprints(spark):
    texts = [(i, prose(i % 7, 80) + " " + prose(i, 80)) for i in range(20, 60)]
    docs = documents(spark, [*ODD, *texts])
    lexicon = fit_lexicon(docs, commonest=0.5)
    prints = {row[0]: row[1] for row in docs.select("doc_id", fingerprint_of(lexicon, F.col("text"))).collect()}
    assert prints[1] == prints[2] and len(set(prints.values())) > 40
    pairs = spark.createDataFrame([(prints[20], prints[20]), (prints[20], prints[27]), (prints[20], prints[21]), (None, prints[1])], "a string, b string")
    same, near, far, unknown = (row[0] for row in pairs.coalesce(1).select(likeness_of(F.col("a"), F.col("b"))).collect())
    assert same == 1 and same > near > far and unknown is None


def test_fingerprints_of_very_long_texts(spark):
    long = [f"w{i}" for i in range(100_000)]
    edited = [f"x{i}" if i % 20 == 0 else word for i, word in enumerate(long)]
    docs = documents(spark, [(1, " ".join(long)), (2, " ".join(edited)), (3, " ".join(f"y{word}" for word in long))])
    prints = [row[0] for row in docs.orderBy("doc_id").select(fingerprint_of(np.zeros(0, np.uint64), F.col("text"))).collect()]
    pairs = spark.createDataFrame([(prints[0], prints[1]), (prints[0], prints[2])], "a string, b string")
    near, far = (row[0] for row in pairs.coalesce(1).select(likeness_of(F.col("a"), F.col("b"))).collect())
    assert near > 0.5 > 0.1 > far


def test_chats_keep_maximal_conversations(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "assistant", "b"), (2, 1, "assistant", "b"), (3, 0, "user", "a"), (3, 1, "assistant", "b")]
    turns += [(4, 0, "user", "b"), (5, 0, None, None), (6, 0, "user", "<|end|>"), (None, 0, "user", "a")]
    found = {row["conv_id"]: row for row in format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert sorted(found) == [2, 4, 5, 6]
    assert (found[2]["n_turns"], found[2]["n_copies"], found[2]["chat"]) == (2, 2, "<|user|>\na<|end|>\n<|assistant|>\nb<|end|>")
    assert found[6]["chat"] == "<|user|>\n< |end|><|end|>"


def test_urls(spark):
    # Made-up hosts.
    labelled = spark.createDataFrame([(f"http://casino{i}.net/win", 1) for i in range(20)] + [(f"http://garden{i}.net/rose", 0) for i in range(20)], "url string, blocked int")
    urls = ["http://A.Shop.com/de/1?x", "http://shop.com", "http://badshop.com/de/", "x http://casino99.net/win#a", "http://garden7.net/", None, "shop.com/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = [tuple(row[k] for k in ("host", "path", "rule", "verdict")) for row in judge_urls(pages, labelled, [Rule("block", "shop.com", "/de/"), Rule("allow", "com", "/")]).orderBy("page_id").collect()]
    assert found[:3] == [("a.shop.com", "/de/1", "shop.com/de/", "block"), ("shop.com", "", None, found[1][3]), ("badshop.com", "/de/", "com/", "allow")]
    assert [x[3] for x in found[3:5]] == ["block", "allow"]
    assert [x[:3] for x in found[5:]] == [("", "", None)] * 2


def test_pages(spark):
    page = (
        "<html><head><title>t</title><script>if (a<b) '</p>'</script></head><body><div class='top'>Our site</div><ul class=menu><li>Home</li></ul>"
        "<div id=content><h1>{0} &amp; more</h1><p>First&nbsp;<b>{0}</b>\n line<br>next</p><p>{1}<form>Search</form></div>"
        "<div class='comments'><p>Nice {0}</div><footer>&copy;</footer>"
    )
    rows = [(i, f"http://h/{i}", page.format(f"w{i}", prose(i))) for i in range(5)] + [(10, None, None), (11, "http://h/", ""), (12, "http://o/", "<p>a<p>b &am")]
    found = {row["page_id"]: row for row in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3]["text"] == f"w3 & more\n\nFirst w3 line next\n\n{prose(3)}"
    assert (found[10]["text"], found[11]["n_chars"], found[12]["text"]) == ("", 0, "a\n\nb &am")


def page_texts(spark, page, n=5):
    """The texts of n pages of one host, made from a pattern with a title and a text."""
    rows = [(i, f"http://h/{i}", page.format(f"Title {i}", prose(i))) for i in range(n)]
    found = extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [row["text"] for row in found.orderBy("page_id").collect()]


@pytest.mark.parametrize("n", [1, 5])
@pytest.mark.parametrize("outer", ["form action='/x.aspx'", "div class='page has-sidebar'", "div class='no-sidebar'"])
def test_pages_wrapped_in_a_part_named_like_an_aside(spark, outer, n):
    page = f"<body><{outer}><nav>Home</nav><article><h1>{{0}}</h1><p>{{1}}</p></article><div class=sidebar>More</div></{outer.split()[0]}></body>"
    assert page_texts(spark, page, n) == [f"Title {i}\n\n{prose(i)}" for i in range(n)]


@pytest.mark.parametrize(
    "article",
    [
        "<article><h1>{0}</h1><div class=share>Share</div><div class=body><p>{1}</p></div><p>End of {0}</p></article>",
        "<main><h1>{0}</h1><section><p>{1}</p></section><p>End of {0}</p></main>",
        "<div class=post><h1>{0}</h1><table><tr><td>{1}</td></tr></table><p>End of {0}</p></div>",
    ],
)
def test_pages_keep_what_surrounds_the_body_of_an_article(spark, article):
    page = f"<body><nav>Home</nav>{article}<footer>Imprint</footer></body>"
    assert page_texts(spark, page) == [f"Title {i}\n\n{prose(i)}\n\nEnd of Title {i}" for i in range(5)]


def test_pages_keep_a_title_in_the_header_of_main_and_a_constant_listing(spark):
    page = "<body><header>Our site</header><main><header><h1>{0}</h1></header><p>{1}</p><pre>make install</pre><p>Share this</p></main></body>"
    assert page_texts(spark, page) == [f"Title {i}\n\n{prose(i)}\n\nmake install" for i in range(5)]


def test_long_comments_are_no_article(spark):
    page = "<body><article><h1>{0}</h1><p>{1}</p></article><div id=comments><p>{1} {1} {0}</p></div></body>"
    assert page_texts(spark, page) == [f"Title {i}\n\n{prose(i)}" for i in range(5)]


def test_language_models_prefer_the_target(spark):
    texts = [(i, ("red green blue " if i % 2 else "one two three ") * 30) for i in range(40)]
    targets = spark.createDataFrame([(i,) for i, _ in texts if i % 2], "doc_id long")
    found = {row["doc_id"]: row["score"] for row in score_documents(documents(spark, [*ODD, *[t for t in texts if t[0] > 6]]), targets).collect()}
    assert found[11] > 0 > found[12] and found[1] == 0
    assert {row["score"] for row in score_documents(documents(spark, texts), targets.limit(0)).collect()} == {0.0}


def test_language_models_know_words_that_are_rare_in_a_large_corpus(spark):
    filler = spark.range(100, 500).selectExpr("id as doc_id", "repeat('one two three four five ', 1000) as text")
    told = spark.range(1000, 1300).selectExpr("id as doc_id", "if(id % 2 = 0, 'one amber two', 'one cedar two') as text")
    targets = spark.range(1000, 1200, 2).withColumnRenamed("id", "doc_id")
    found = {row["doc_id"]: row["score"] for row in score_documents(filler.union(told), targets).where("doc_id >= 1000").collect()}
    assert found[1298] > found[1299] + 0.5


def test_language_models_look_up_pairs_alike_in_memory_and_in_the_table(spark):
    texts = [*ODD, *((i, " ".join(np.random.default_rng(i).choice(["red", "green", "blue", "one", "two"][i % 2 :], 50))) for i in range(10, 60))]
    targets = spark.range(10, 60, 2).withColumnRenamed("id", "doc_id")
    held, joined = (sorted(map(tuple, score_documents(documents(spark, texts), targets, held_pairs).collect())) for held_pairs in (1000, 0))
    assert len(held) == len(texts)
    assert [row[:2] for row in held] == [row[:2] for row in joined]
    assert np.allclose([row[2] for row in held], [row[2] for row in joined], atol=1e-6)


def test_target_texts_are_those_of_the_chosen_documents(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(2000)] + [(3, "again"), (None, "lost")])
    chosen = spark.range(0, 3000, 3).withColumnRenamed("id", "doc_id")
    found = sorted(row["text"] for row in target_texts(docs, chosen).collect())
    assert found == sorted([f"text {i}" for i in range(0, 2000, 3)] + ["again"])


def test_target_texts_stay_where_they_are_read(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "5000")  # less than the documents or the chosen ids take
    try:
        found = target_texts(documents(spark, [(i, f"text {i}") for i in range(2000)]), spark.range(0, 3000, 3).withColumnRenamed("id", "doc_id"))
        assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 667
    finally:
        spark.conf.set(threshold, before)


@pytest.mark.parametrize("fold", [5])
def test_held_out_languages(spark, fold):
    rows = jobs.document_languages(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01").where("held_out")
    docs = jobs.table(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01", "documents").select("doc_id", "lang")
    assert rows.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
