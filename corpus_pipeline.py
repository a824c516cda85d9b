"""From raw documents to packed training sequences, one stage after the other.

Each stage works on what the one before it kept. Its result is written and read again, so a stage
that fails is repeated alone, and no stage carries the lineage of another.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import jobs
from ledgerline.llm.components import saved, shared_folder
from ledgerline.llm.contamination import find_contamination
from ledgerline.llm.languages import UNDETERMINED, fit_languages, language_of
from ledgerline.llm.near_duplicates import near_duplicates
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.toxicity import fit_toxicity, toxicity_of


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language that the model can tell: those without text or letters.

    Where no document names its language there is nothing to learn from, and letters alone decide.
    """
    model = fit_languages(docs)
    if not model.members:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(model, F.col("text"))["lang_pred"] != UNDETERMINED)


def keep_civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents."""
    model = fit_toxicity(docs, jobs.table(spark, folder, "labels"))
    return docs.where(toxicity_of(model, F.col("text")) < jobs.TOXIC_FROM)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of repeated rows."""
    copies = saved(near_duplicates(docs).where("doc_id <> component_id").select("doc_id"))
    kept = docs.join(copies, "doc_id", "left_anti")
    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    found = find_contamination(docs, jobs.table(spark, folder, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences."""
    return pack_documents(docs, jobs.tokenizer_json())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("toxicity", keep_civil),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`; the result is that of the last one."""
    docs = jobs.table(spark, folder, "documents")
    target = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (name, stage) in enumerate(STAGES):
        path = f"{target}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
