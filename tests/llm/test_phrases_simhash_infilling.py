"""Phrase mining, SimHash groups and fill-in-the-middle examples against plain Python, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from ledgerline.llm import jobs
from ledgerline.llm.bk_trees import Forest
from ledgerline.llm.collocations import mine_phrases
from ledgerline.llm.infilling import cut_texts, infill_documents
from ledgerline.llm.simhash import simhash, simhash_groups

# Other columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, n long, phrase string, fingerprint string, form string, cut string"
ODD = [(1, None, "en"), (2, "", "en"), (3, " \n", None), (4, "A b.", None), (4, "A b.", None), (5, "ß" * 3000, "de"), (6, "word " * 20000, "de"), (None, "x y", "en")]


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, 7, "p", "f", "m", "c") for i, text, lang in rows], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def expected_phrases(rows, top):
    counts, totals, found = defaultdict(Counter), Counter(), []
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for at in range(len(words) - size + 1):
                    counts[lang][tuple(words[at : at + size])] += 1
    for lang, n in counts.items():
        ranked = []
        for phrase, a in n.items():
            longer = max((b for other, b in n.items() if len(other) == 3 and b >= 10 and phrase in (other[:2], other[1:])), default=0)
            if len(phrase) > 1 and a >= 10 and 100 * longer < 50 * a:
                score, cut = min((1_000_000 * a * a // (n[phrase[:k]] * n[phrase[k:]]), k) for k in range(1, len(phrase)))
                ranked.append((-score, -a, " ".join(phrase).encode(), n[phrase[:cut]], n[phrase[cut:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def test_phrases_equal_brute_force(spark):
    choose = random.Random(5)
    vocabulary = ["a", "B", "c", "new", "York", "city", "Élan", "über", "x.y", "d,", "e\t f", "g\n"]
    rows = [*ODD, *((i, " ".join(choose.choices(vocabulary, range(1, 13), k=80)), choose.choice(["en", "de", None])) for i in range(20, 60))]
    rows += [(100 + i, "Rare pair here. rare pair there", "fr") for i in range(5)]
    for top in (2000, 3):
        got = mine_phrases(documents(spark, rows), top=top)
        assert sorted(map(tuple, got.collect())) == expected_phrases(rows, top)
    assert [row["phrase"] for row in got.where("lang = 'fr'").collect()] == ["rare pair"]


def test_no_phrases(spark):
    assert mine_phrases(documents(spark, [])).count() == 0
    assert mine_phrases(documents(spark, [(1, "only once", "en")])).count() == 0


def expected_groups(points, blocks, radius):
    group = np.arange(len(points))
    near = (np.bitwise_count(points[:, None] ^ points[None]) <= radius) & (blocks[:, None] == blocks[None])
    while True:
        least = np.where(near, group[None], len(group)).min(1)
        if (least == group).all():
            return group
        group = least


@pytest.mark.parametrize("seed", range(8))
def test_bk_trees_equal_brute_force(seed):
    chance = np.random.default_rng(seed)
    n = 40 * seed + 1
    blocks, points = chance.integers(0, 4, n), chance.integers(0, 2**64, 3, dtype=np.uint64)[chance.integers(0, 3, n)]
    for _ in range(seed):
        points = points ^ (np.uint64(1) << chance.integers(0, 64, n).astype(np.uint64))
    assert Forest(blocks, points).groups(3).tolist() == expected_groups(points, blocks, 3).tolist()


def expected_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(found >> bit & 1 for found in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    choose = random.Random(3)
    base = [f"word{choose.randrange(400)}" for _ in range(400)]
    rows = [*ODD, (7, "\t", "en")]
    for i in range(20, 70):
        words = list(base)
        for _ in range(i % 5):
            words[choose.randrange(400)] = f"new{choose.randrange(9)}"
        rows.append((i, " ".join(words[: 400 - i % 3]), "en"))
    prints = {text: expected_fingerprint(text) for _, text, _ in rows}
    points = np.array(sorted(set(prints.values())), np.uint64)
    group = dict(zip(points.tolist(), expected_groups(points, np.zeros(len(points)), 3).tolist(), strict=True))
    ids = defaultdict(set)
    for i, text, _ in rows:
        ids[group[prints[text]]].add(i)
    least = {number: min((i for i in found if i is not None), default=None) for number, found in ids.items()}
    expected = sorted([(i, f"{prints[text]:016x}", least[group[prints[text]]]) for i, text, _ in rows], key=str)
    assert sorted(map(tuple, simhash_groups(documents(spark, rows)).collect()), key=str) == expected
    assert len({found for *_, found in expected}) < len(set(prints.values()))
    assert simhash_groups(documents(spark, [])).count() == 0


def test_simhash_of_a_text_longer_than_a_step():
    text = " ".join(f"w{i}" for i in range(20_000))
    assert simhash(text) % (1 << 64) == expected_fingerprint(text)


def units_of(text):
    return re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text or "")


def test_cuts_equal_a_walk_over_units():
    choose = random.Random(1)
    texts = [None, "", " ", "a", " a", "a ", "\x0b\x0c\r", "\x1f\x0e \x08a", "x y " * 300_000]
    texts += ["".join(choose.choice(" \n\tabé漢😀\x0e\x1f!\xa0") for _ in range(choose.randint(0, 60))) for _ in range(2000)]
    numbers = np.array([[choose.randrange(1 << 32) for _ in texts] for _ in range(2)], np.int64)
    for text, first, second, n, prefix, middle in zip(texts, *numbers.tolist(), *cut_texts(pa.array(texts), *numbers), strict=True):
        units = units_of(text)
        low, high = sorted((first % (len(units) + 1), second % (len(units) + 1)))
        assert (n, prefix, middle) == (len(units), len("".join(units[:low])), len("".join(units[low:high])))


def test_infilled_documents_can_be_restored(spark):
    rows = [*ODD, (8, "has <S> inside", "en"), *((i, f" Word{i} 漢字 x\ny  " * (i % 7), "en") for i in range(20, 200))]
    expected = []
    for i, text, _ in rows:
        text, units = text or "", units_of(text)
        digest = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
        numbers = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
        low, high = sorted(number % (len(units) + 1) for number in numbers[:2])
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        if not text or re.search("<[PSM]>", text) or numbers[2] % 100 >= 50:
            expected.append((i, text, len(units), "plain", None, None, text))
        elif numbers[3] % 100 < 80:
            expected.append((i, text, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"))
        else:
            expected.append((i, text, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"))
    made = infill_documents(documents(spark, rows))
    assert sorted(map(tuple, made.collect()), key=str) == sorted(expected, key=str)
    assert {row[3] for row in expected} == {"plain", "psm", "spm"}
    assert made.where(jobs.restored(made["output"], made["form"]) != made["text"]).count() == 0
    assert infill_documents(documents(spark, [])).count() == 0
