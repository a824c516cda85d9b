"""The corpus pipeline from documents to sequences, on small rows made up here."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"
# Common words of two languages, and an insult made up for the test.
WORDS = {"en": "the house and the water of this town with many old trees".split(), "de": "das Haus und der Fluss mit einer Stadt voller alter Bäume".split()}
INSULT = "blarghead"


def prose(seed, lang, n=60):
    return " ".join(np.random.default_rng(seed).choice(WORDS[lang], n))


@pytest.fixture
def tables(spark, scratch):
    """Write documents, labels and benchmark; return the folder."""

    def write(documents, labels, benchmark):
        rows = [(i, text, lang, "s", len(text or ""), "x") for i, text, lang in documents]
        spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
        spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
        return scratch

    return write


def test_each_stage_takes_out_its_documents(spark, tables):
    item, clean = prose(900, "en", 20), prose(901, "en")
    docs = [(i, prose(i, "de" if i % 2 else "en") + f" {INSULT}" * (i % 10 == 0), "de" if i % 2 else "en") for i in range(100, 300)]
    docs += [(1, clean, "en"), (2, clean.upper(), "en"), (1, clean, "en"), (3, None, None), (4, "123 !", "en"), (5, f"{prose(902, 'en', 30)} {item}", "en")]
    folder = tables(docs, [(i, 1, int(i % 10 == 0)) for i in range(100, 300)], [(1, item)])
    found = {row["doc_id"] for row in corpus_pipeline.run(spark, folder).collect()}
    toxic = {i for i in range(100, 300) if i % 10 == 0}
    assert not found & {2, 3, 4, 5, *toxic}
    assert found == {1, *range(100, 300)} - toxic


def test_repeated_rows_leave_one(spark, tables):
    folder = tables([(1, prose(1, "en"), "en")] * 3 + [(2, prose(2, "en"), "en"), (None, prose(3, "en"), "en")], [], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, folder)
    assert kept.columns == docs.columns
    assert sorted(str(row["doc_id"]) for row in kept.collect()) == ["1", "2", "None"]


def test_documents_stay_where_no_language_is_named(spark, tables):
    folder = tables([(1, prose(1, "en"), None), (2, "Ünd", None), (3, "123 !", None), (4, None, None)], [], [])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert {row["doc_id"] for row in corpus_pipeline.keep_known_languages(spark, docs, folder).collect()} == {1, 2}


def test_empty_tables(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [], [])).count() == 0
