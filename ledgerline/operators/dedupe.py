"""Row de-duplication and one-row-per-key selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key, order: list[Column]) -> DataFrame:
    """One row per ``key``: the first under ``order`` (a list of sort expressions).

    A ``row_number() == 1`` window; Spark plans a partial group limit before the shuffle, so each
    task sends at most one row per key and a key holding many rows costs no more than the scan.
    Callers should make ``order`` total (end it with enough columns to break every tie) so the
    pick is deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


# Latest transaction first: date, then time, then id, all descending. The remaining columns only
# make the pick deterministic when a corrected transaction repeats all three.
LATEST_ORDER = ("TransactionDate", "TransactionTime", "TransactionID")
TIE_BREAK = ("TransactionAmountINR", "CustAccountBalance", "CustLocation", "CustGender", "CustomerDOB", "Age")


def latest_per_customer(df: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Each customer's most recent row."""
    order = [F.col(c).desc() for c in LATEST_ORDER if c in df.columns]
    order += [F.col(c).desc_nulls_last() for c in TIE_BREAK if c in df.columns]
    return first_per_key(df, key, order)


def duplicate_count(df: DataFrame, name: str) -> DataFrame:
    """One row: the table name, its row count and the copies beyond the first of each equal set."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return counted.groupBy().agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
    )
