"""The customer / transaction / time star built from cleaned rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import date_key, month_name
from ledgerline.operators.dedupe import latest_per_customer
from ledgerline.schemas import CUSTOMER_COLUMNS


@dataclass
class Star:
    """The three star tables. ``fact`` holds TransactionAmount (the renamed amount)."""

    customer: DataFrame
    fact: DataFrame
    time: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"customer": self.customer, "transaction": self.fact, "time": self.time}


def dim_customer_latest(rows: DataFrame) -> DataFrame:
    """One row per customer from its latest transaction: CustomerID, Age, gender, location, balance."""
    return latest_per_customer(rows).select(*CUSTOMER_COLUMNS)


def dim_transaction(rows: DataFrame, with_age: bool = False, lake_order: bool = False) -> DataFrame:
    """Transaction fact: the cleaned rows projected, amount renamed to TransactionAmount."""
    amount = F.col("TransactionAmountINR").alias("TransactionAmount")
    if lake_order:
        cols = ["TransactionID", "CustomerID", "TransactionDate", "TransactionTime", amount]
    else:
        cols = ["TransactionID", "TransactionDate", "TransactionTime", amount, "CustomerID"]
    if with_age:
        cols.append("Age")
    return rows.select(*cols)


def dim_time(dates: DataFrame, column: str = "TransactionDate") -> DataFrame:
    """One row per distinct date that occurs: Date, Year, Month, MonthName, Quarter, DateID.

    Gaps are not filled. The table has at most one row per calendar day, so it is safe to broadcast.
    """
    d = F.col("Date")
    return (
        dates.select(F.col(column).alias("Date"))
        .where(d.isNotNull())
        .distinct()
        .select(
            d,
            F.year(d).cast("bigint").alias("Year"),
            F.month(d).cast("bigint").alias("Month"),
            month_name(d).alias("MonthName"),
            F.quarter(d).cast("bigint").alias("Quarter"),
            date_key(d).alias("DateID"),
        )
    )
