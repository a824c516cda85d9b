"""Jobs of the training-data pipeline: each takes a session and a folder of tables and applies one
operator to a whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.chats import format_chats
from ledgerline.llm.collocations import mine_phrases
from ledgerline.llm.contamination import find_contamination
from ledgerline.llm.fingerprints import fingerprint_of, fit_lexicon, likeness_of
from ledgerline.llm.infilling import infill_documents, restored
from ledgerline.llm.language_models import score_documents
from ledgerline.llm.languages import fit_languages, language_of
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.pages import extract_pages
from ledgerline.llm.simhash import simhash_groups
from ledgerline.llm.toxicity import fit_toxicity, toxicity_of

TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold_of(folds: int) -> Column:
    """A document's fold, fixed by its id: one fold is kept from training to measure a model by."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_json(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file from `folder`, or from the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(table(spark, folder, "pages"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document judged by the benchmark passages it repeats."""
    return find_contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_json())


def compare_edited(docs: DataFrame, edited: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited versions of them, with the lexicon of all documents.

    edited has doc_id, text, its edited version and next_text, a text to tell it from. One row per
    row: doc_id, n_chars, edited_sha256, both fingerprints, and the likeness of the text's
    fingerprint to the edited text's (near_edited) and to the other text's (near_next).
    """
    lexicon = fit_lexicon(docs)
    prints = edited.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_of(lexicon, F.col("text")).alias("fingerprint"),
        fingerprint_of(lexicon, F.col("edited")).alias("edited_fingerprint"),
        fingerprint_of(lexicon, F.col("next_text")).alias("next_fingerprint"),
    )
    near = {name: likeness_of(F.col("fingerprint"), F.col(other)) for name, other in (("near_edited", "edited_fingerprint"), ("near_next", "next_fingerprint"))}
    return prints.withColumns(near).drop("next_fingerprint")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(fold_of(5) != 0))
    found = docs.select("doc_id", (fold_of(5) == 0).alias("held_out"), language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation, rendered for training."""
    return format_chats(table(spark, folder, "conversations"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near_duplicates(table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the held-out quarter."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(docs, table(spark, folder, "labels").where(fold_of(4) != 2))
    scored = docs.select("doc_id", (fold_of(4) == 2).alias("held_out"), toxicity_of(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by its likeness to those labelled as good."""
    return score_documents(table(spark, folder, "documents"), table(spark, folder, "labels").where("quality = 1"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two or three words that stick together most in each language."""
    return mine_phrases(table(spark, folder, "documents"))


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and its group of similar ones."""
    return simhash_groups(table(spark, folder, "documents"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, by digests of the example and of the text restored from it."""
    made = infill_documents(table(spark, folder, "documents"))
    digests = {"output_sha256": F.sha2("output", 256), "restored_sha256": F.sha2(restored(F.col("output"), F.col("form")), 256)}
    return made.withColumns(digests).drop("text", "output")
