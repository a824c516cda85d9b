"""Audits of the raw feed and of the cleaning rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import DatePolicy, age_years
from ledgerline.functions.nulls import null_tokens_to_null
from ledgerline.operators.profiling import summarize
from ledgerline.plans.cleaning import MAX_AGE, MIN_AGE, distinct_lines
from ledgerline.schemas import RAW_FIELDS

DAY_FIRST_ANY = DatePolicy(("dmy",), (2, 4))
MONTH_FIRST_ANY = DatePolicy(("mdy",), (2, 4))


def parsed_before_age_rule(landing: DataFrame) -> DataFrame:
    """Distinct lines that pass every check except the age rule, with the typed helper columns."""
    return distinct_lines(landing).where(F.col("_ok_date"))


def age_rule_audit(landing: DataFrame) -> DataFrame:
    """Count, mean, min and max of Age, balance and amount over the rows the age rule drops."""
    rows = parsed_before_age_rule(landing)
    bad = rows.where(~F.col("_age").between(MIN_AGE, MAX_AGE)).select(
        F.col("_age").alias("Age"), F.col("_bal").alias("CustAccountBalance"), F.col("_amt").alias("TransactionAmountINR")
    )
    return summarize(bad, ["Age", "CustAccountBalance", "TransactionAmountINR"])


def century_repair_audit(landing: DataFrame) -> DataFrame:
    """Birth dates moved back a century, per birth year as read, with how many then pass the age rule."""
    rows = parsed_before_age_rule(landing).where(F.col("_dob_read") >= F.col("_txn"))
    return rows.groupBy(F.year("_dob_read").cast("bigint").alias("birth_year_read")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_age").between(MIN_AGE, MAX_AGE)).alias("kept_rows"),
    ).select(
        "birth_year_read", (F.col("birth_year_read") - 100).alias("birth_year_repaired"), "rows", "kept_rows"
    )


def wrap_negative_age(landing: DataFrame) -> DataFrame:
    """The alternative century fix: age from unrepaired dates, plus 100 when negative."""
    rows = parsed_before_age_rule(landing)
    naive = age_years("_txn", "_dob_read")
    return rows.select(
        "TransactionID",
        "CustomerID",
        naive.alias("naive_age"),
        F.when(naive < 0, naive + 100).otherwise(naive).alias("age"),
    )


def date_policy_disagreements(landing: DataFrame, columns=("CustomerDOB", "TransactionDate")) -> DataFrame:
    """How often day-first and month-first readings agree, differ or fail, per date column."""
    parts = []
    for c in columns:
        v = null_tokens_to_null(c)
        dmy, mdy = DAY_FIRST_ANY.parse(v), MONTH_FIRST_ANY.parse(v)
        parts.append(
            landing.where(v.isNotNull()).select(F.lit(c).alias("column_name"), dmy.alias("_d"), mdy.alias("_m"))
        )
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    d, m = F.col("_d"), F.col("_m")
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("values"),
        F.count_if(d.isNotNull() & m.isNotNull() & (d == m)).alias("both_same"),
        F.count_if(d.isNotNull() & m.isNotNull() & (d != m)).alias("both_differ"),
        F.count_if(d.isNotNull() & m.isNull()).alias("day_first_only"),
        F.count_if(d.isNull() & m.isNotNull()).alias("month_first_only"),
        F.count_if(d.isNull() & m.isNull()).alias("neither"),
    )


def duplicate_transaction_ids(landing: DataFrame) -> DataFrame:
    """Transaction ids delivered with at least two different contents, with arrival span."""
    lines = landing.where(F.col("TransactionID").isNotNull())
    versions = lines.groupBy(*RAW_FIELDS).agg(
        F.count(F.lit(1)).alias("_lines"), F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last")
    )
    per_id = versions.groupBy("TransactionID").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_lines").cast("bigint").alias("lines"),
        F.min("_first").alias("first_landed_at"),
        F.max("_last").alias("last_landed_at"),
    )
    return per_id.where(F.col("versions") >= 2)


def head_rows(landing: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines by arrival (landed_at, source_file, TransactionID nulls last)."""
    return landing.orderBy(
        F.asc_nulls_last("landed_at"), F.asc_nulls_last("source_file"), F.asc_nulls_last("TransactionID")
    ).limit(n)


def customer_lookup(landing: DataFrame, customer_id: str = "C1000042") -> DataFrame:
    """All delivered lines of one customer (exact, untrimmed match)."""
    return landing.where(F.col("CustomerID") == F.lit(customer_id))
