"""Training-data operators against plain Python versions of what they compute, on rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from ledgerline.llm import wrappers
from ledgerline.llm.chats import format_chats
from ledgerline.llm.contamination import find_contamination
from ledgerline.llm.pages import extract_pages
from ledgerline.llm.urls import Rule, judge_urls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def contamination(texts, items, size):
    """doc_id, words, words hit, items found, their digest and the verdict, by comparing everything with everything."""
    for doc_id, text in texts:
        words, hit, found = words_of(text), set(), set()
        for item_id, item in items:
            item = words_of(item)
            length = min(size, len(item))
            for i in range(len(item) - length + 1 if item else 0):
                for at in range(len(words) - length + 1):
                    if words[at : at + length] == item[i : i + length]:
                        hit.update(range(at, at + length))
                        found.add(item_id)
        digest = hashlib.sha256(",".join(sorted(str(i) for i in found if i is not None)).encode()).hexdigest()
        yield doc_id, len(words), len(hit), len(found - {None}), digest, bool(hit) and 20 * len(hit) >= len(words)


@pytest.mark.parametrize("block_words", [1_000_000, 3])
def test_contamination_equals_brute_force(spark, block_words):
    pick = random.Random(5)
    # Few different words, so that windows overlap, repeat and share their rarest word.

    def text(n):
        return " ".join(pick.choice(["a", "B", "c", "Ünd", "e5"]) for _ in range(n))

    items = [(i, text(pick.choice([1, 3, 4, 6, 12]))) for i in range(5, 14)] + [(20, None), (21, " .,"), (None, "c c c c"), (5, "a a a a a")]
    texts = [(i, text(i)) for i in range(60)] + [(7, text(7)), (7, "b"), (100, None), (101, ""), (None, text(30)), (102, "x " * 5000 + text(9))]
    docs = spark.createDataFrame([(*row, "clash", 0) for row in texts], "doc_id long, text string, word string, items int")
    found = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"), size=4, block_words=block_words)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(contamination(texts, items, 4), key=str)


def test_windows_too_many_to_broadcast_are_shuffled(spark):
    items = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "zero one two three four"), (2, "four three two one"), (3, None)], "doc_id long, text string")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        found = find_contamination(docs, items, size=4)
        assert sorted(row["n_hit"] for row in found.collect()) == [0, 0, 4]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_rules_for_urls_equal_brute_force(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "example.org", "/es/"), Rule("block", "example.org", "/en/1"), Rule("block", "a.example.org", "/")]
    hosts = ["org", "example.org", "A.example.ORG", "xexample.org", "example.org.net", ""]
    urls = [f"http://{host}{path}" for host in hosts for path in ("", "/", "/es/x", "/en/12#a", "/en?/es/", "?/es/")] + [None, "example.org/es/", "http://org/"]
    # Made-up hosts.
    labelled = spark.createDataFrame([("http://casino.net/", 1), ("http://garden.net/", 0)], "url string, blocked int")
    pages = spark.createDataFrame([(i, url, "clash") for i, url in enumerate([*urls, *urls])], "page_id long, url string, rule string")
    found = {row["page_id"]: row for row in judge_urls(pages, labelled, rules).collect()}
    assert len(found) == 2 * len(urls)
    for i, url in enumerate([*urls, *urls]):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.lower()
        fits = [rule for rule in rules if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)]
        best = max(fits, key=lambda rule: len(rule.host + rule.path), default=None)
        assert (found[i]["host"], found[i]["path"]) == (host, path)
        assert found[i]["rule"] == (best and best.host + best.path)
        assert best is None or found[i]["verdict"] == best.verdict
    assert judge_urls(pages.limit(0), labelled, rules).count() == 0


def test_maximal_conversations_equal_brute_force(spark):
    pick = random.Random(3)
    # Made-up chat turns.
    chats = {i: tuple(pick.choice("ab") for _ in range(pick.randint(1, 5))) for i in range(80)}
    turns = [(i, at, "user", text, "clash") for i, chat in chats.items() for at, text in enumerate(chat)]
    found = {row["conv_id"] for row in format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, chat string")).collect()}
    longest = {chat for chat in chats.values() if not any(other != chat and other[: len(chat)] == chat for other in chats.values())}
    assert found == {min(i for i, chat in chats.items() if chat == kept) for kept in longest}


def test_long_pages_take_seconds_and_keep_the_article(spark):
    kinds = "p h2 h3 ul li blockquote table section".split()

    def page(i, n=15_000):
        pick = random.Random(i)
        return "".join(f"<{kind}>w{i} {k}</{kind}>" for k in range(n) for kind in [pick.choice(kinds)])

    rows = [(i, f"http://h/{i}", f"<body><nav>Home</nav><article>{page(i)}</article><div>Our site</div></body>", "clash") for i in (1, 2, 3, 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    start = time.monotonic()
    found = [row["text"] for row in extract_pages(pages).orderBy("page_id").collect()]
    assert time.monotonic() - start < 60
    assert found == ["\n\n".join(f"w{i} {k}" for k in range(15_000)) for i in (1, 2, 3, 3)]
    assert extract_pages(pages.limit(0)).count() == 0


def test_stepwise_alignment_covers_both_streams_in_order():
    pick = random.Random(1)
    for _ in range(200):
        left, right = ([(pick.choice("abcdef"), "") for _ in range(pick.randint(0, 30))] for _ in range(2))
        a = b = 0
        for i, j, size in wrappers.stepwise(left, right):
            assert i >= a and j >= b and size > 0 and left[i : i + size] == right[j : j + size]
            a, b = i + size, j + size
    same = [(str(i), "") for i in range(500)]
    assert list(wrappers.stepwise(same, same[:100] + [("new", "")] * 200 + same[100:])) == [(0, 0, 100), (100, 300, 400)]


def test_very_deep_pages():
    assert max(len(part.path) for part in wrappers.page_parts("<div>x" * 50_000)) < 10_000


def test_streams_are_aligned_alike_at_any_length():
    rng = random.Random(3)
    shared = [(f"s{i}", "") for i in range(2500)]
    for _ in range(40):
        left, right = ([(name, ""), *((rng.choice("abcd"), "") for _ in range(30))] for name in ("x", "y"))
        short = list(wrappers.shared_runs(left, right))
        assert list(wrappers.shared_runs(shared + left, shared + right)) == [(0, 0, 2500), *((i + 2500, j + 2500, size) for i, j, size in short)]
