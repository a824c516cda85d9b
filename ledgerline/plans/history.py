"""The customer table with history: which gender and location each customer had from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.text import location_key

STATE = ("CustGender", "location_key")


def customer_history(rows: DataFrame) -> DataFrame:
    """One row per unbroken run of equal states of a customer.

    ``rows`` are cleaned transactions with their ``landed_at``. A day's state is that of its last
    transaction; days without one have none. Columns CustomerID, version (from 1 in date order),
    CustGender, location_key, valid_from (included) and valid_to (excluded, null for the current
    version). Spellings of a location that differ in case, spacing or Unicode form are one state.

    A day's rows are reduced before they are shuffled, so a customer never brings more rows to a task
    than there are days.
    """
    last = F.max(F.struct("TransactionTime", "TransactionID", "landed_at", "location_key", "CustGender"))
    keyed = rows.withColumn("location_key", location_key("CustLocation"))
    days = keyed.groupBy("CustomerID", "TransactionDate").agg(last.alias("last"))
    days = days.select("CustomerID", "TransactionDate", *(F.col(f"last.{c}").alias(c) for c in STATE))
    order = Window.partitionBy("CustomerID").orderBy("TransactionDate")
    state = F.struct(*STATE)
    starts = days.withColumn("_before", F.lag(state).over(order)).where(~F.col("_before").eqNullSafe(state))
    return starts.select(
        "CustomerID",
        F.row_number().over(order).cast("bigint").alias("version"),
        *STATE,
        F.col("TransactionDate").alias("valid_from"),
        F.lead("TransactionDate").over(order).alias("valid_to"),
    )
