"""Reading the landing feed and the warehouse tables.

The feed is text: every field is read as a string against a fixed schema and typed later by the
cleaning jobs, so one bad value never changes a column's type. Null tokens (``nan``, ``NA``, ...)
are mapped to null at the read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.nulls import NULL_TOKENS, null_tokens_to_null
from ledgerline.schemas import LANDING_EXTRA, LANDING_SCHEMA, RAW_FIELDS, RAW_SCHEMA


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A warehouse table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when it has fewer splits than the cluster has task slots.

    A large feed arrives as many files and needs nothing; a single small file would otherwise be
    parsed by one task. The round-robin shuffle only happens in that small case.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_landing(spark: SparkSession, folder: str, name: str = "txn_landing", parallel: bool = True) -> DataFrame:
    """The landing table with the nine raw fields as text plus ``source_file`` and ``landed_at``."""
    df = spark.read.schema(LANDING_SCHEMA).parquet(table_path(folder, name))
    return spread(df) if parallel else df


def normalize_landing(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Map null tokens to null in the nine raw fields; other columns pass through unchanged."""
    return df.withColumns({c: null_tokens_to_null(c, tokens) for c in RAW_FIELDS})


def read_raw_csv(
    spark: SparkSession,
    paths,
    recursive: bool = True,
    null_tokens: bool = True,
    with_source: bool = True,
) -> DataFrame:
    """Headed, comma-separated, double-quoted CSV files read as text.

    ``paths`` is one path or a list; folders are searched recursively. A doubled quote inside a
    quoted field is an escaped quote. With ``null_tokens`` the usual missing-value tokens become
    null, otherwise only empty fields do. ``with_source`` adds the file each line came from.
    """
    if isinstance(paths, str):
        paths = [paths]
    df = (
        spark.read.schema(RAW_SCHEMA)
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("recursiveFileLookup", recursive)
        .option("mode", "PERMISSIVE")
        .csv(list(paths))
    )
    if null_tokens:
        df = normalize_landing(df)
    if with_source:
        df = df.withColumn("source_file", F.col("_metadata.file_path"))
    return df


def read_csv_inferred(spark: SparkSession, paths, recursive: bool = True) -> DataFrame:
    """Headed CSV with null tokens as null and each column typed the way the scripts' reader does.

    One aggregate pass decides per column: bigint when every value is an integer, else double
    when every value is a number, else string; the columns are then cast in one projection.
    """
    from ledgerline.operators.profiling import infer_types

    text = read_raw_csv(spark, paths, recursive=recursive, null_tokens=True, with_source=False)
    types = {r["column_name"]: r["inferred_type"] for r in infer_types(text, text.columns).collect()}
    whole = [c for c in text.columns if types[c] == "bigint"]
    if whole:
        # Integers beyond 64 bits stay text, which holds every digit.
        long = text.agg(*[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("bigint").isNull()).alias(c) for c in whole]).first()
        types |= {c: "string" for c in whole if long[c]}
    return text.select(*[F.col(c).cast(types[c]).alias(c) for c in text.columns])


__all__ = [
    "LANDING_EXTRA",
    "normalize_landing",
    "read_csv_inferred",
    "read_landing",
    "read_raw_csv",
    "read_table",
    "table_path",
]
