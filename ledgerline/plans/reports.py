"""The eight spending reports over the customer / transaction / time star.

Each report takes the star tables (``customer``: one row per customer, ``fact``: transactions with
``TransactionAmount``, ``time``: one row per date) and returns a DataFrame. Money totals are exact
decimal sums rounded to the cent. Reports that work per customer aggregate the fact per customer
first (map-side combined, so a customer with a huge share of rows costs no extra) and then join
one row per customer; reports that need every transaction join the fact to its customer and let
adaptive execution split skewed join partitions. The time table has at most one row per calendar
day, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions.bands import (
    age_group,
    balance_category,
    frequency_category,
    hour_of_day,
    percent_change,
    time_of_day,
    time_of_day_literal,
)
from ledgerline.functions.money import money_sum

AMOUNT = "TransactionAmount"
_EXACT = DecimalType(38, 6)


def _with_customer(fact: DataFrame, customer: DataFrame, *cols) -> DataFrame:
    """Fact rows joined to the listed customer columns (inner join on CustomerID)."""
    return fact.join(customer.select("CustomerID", *cols), "CustomerID")


def _with_time(fact: DataFrame, time: DataFrame, *cols) -> DataFrame:
    """Fact rows joined to the listed time columns; the time table is bounded by the calendar."""
    t = time.select(F.col("Date").alias("TransactionDate"), *cols)
    return fact.join(F.broadcast(t), "TransactionDate")


def per_customer_activity(fact: DataFrame) -> DataFrame:
    """Per customer: transaction_count, exact total (decimal), mean amount, first and last date."""
    return fact.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum(F.col(AMOUNT).cast(_EXACT)).alias("_total"),
        F.avg(AMOUNT).alias("avg_amount"),
        F.min("TransactionDate").alias("first_date"),
        F.max("TransactionDate").alias("last_date"),
    )


def customers_with_activity(customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Every customer with its activity; customers without transactions get count 0 and null money."""
    act = per_customer_activity(fact)
    return customer.join(act, "CustomerID", "left").withColumn(
        "transaction_count", F.coalesce(F.col("transaction_count"), F.lit(0)).cast("bigint")
    )


def report_age_groups(customer: DataFrame, fact: DataFrame, time: DataFrame) -> DataFrame:
    """Spending per age group, largest total first."""
    rows = _with_time(_with_customer(fact, customer, "Age"), time)
    return (
        rows.groupBy(age_group("Age").alias("age_group"))
        .agg(
            F.count_distinct("TransactionID").alias("total_transactions"),
            F.avg(AMOUNT).alias("avg_transaction_amount"),
            money_sum(AMOUNT).alias("total_amount"),
            F.count_distinct("CustomerID").alias("unique_customers"),
        )
        .orderBy(F.desc("total_amount"), "age_group")
    )


def report_gender_quarter(customer: DataFrame, fact: DataFrame, time: DataFrame) -> DataFrame:
    """Spending per (year, quarter, gender), in time order."""
    rows = _with_time(_with_customer(fact, customer, "CustGender"), time, "Year", "Quarter")
    return (
        rows.groupBy("Year", "Quarter", "CustGender")
        .agg(
            F.count("TransactionID").alias("transaction_count"),
            F.avg(AMOUNT).alias("avg_transaction_value"),
            money_sum(AMOUNT).alias("total_amount"),
            F.max(AMOUNT).alias("highest_transaction"),
            F.min(AMOUNT).alias("lowest_transaction"),
        )
        .orderBy("Year", "Quarter", "CustGender")
    )


def report_location_hour(customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Activity per (location, hour of day); invalid times form a null hour group."""
    rows = _with_customer(fact, customer, "CustLocation")
    return (
        rows.groupBy("CustLocation", hour_of_day("TransactionTime").alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.avg(AMOUNT).alias("avg_amount"),
            money_sum(AMOUNT).alias("total_amount"),
        )
        .orderBy("CustLocation", "hour_of_day")
    )


def report_balance_segments(customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers per balance band: mean transactions, mean of per-customer means, total spent."""
    per_customer = customers_with_activity(customer, fact)
    return per_customer.groupBy(balance_category("CustAccountBalance").alias("balance_category")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg("transaction_count").alias("avg_transactions_per_customer"),
        F.avg("avg_amount").alias("avg_transaction_value"),
        F.round(F.sum("_total"), 2).cast("double").alias("total_amount_spent"),
    )


def location_month_totals(customer: DataFrame, fact: DataFrame, time: DataFrame, by_year: bool) -> DataFrame:
    keys = ["Year", "Month"] if by_year else ["Month"]
    rows = _with_time(_with_customer(fact, customer, "CustLocation"), time, *keys)
    return rows.groupBy(*keys, "CustLocation").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum(AMOUNT).alias("total_amount"),
        F.avg(AMOUNT).alias("avg_transaction_value"),
    )


def report_top_locations(customer: DataFrame, fact: DataFrame, time: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-spending locations of each calendar month (years pooled), by month and rank."""
    totals = location_month_totals(customer, fact, time, by_year=False)
    w = Window.partitionBy("Month").orderBy(F.desc("total_amount"), "CustLocation")
    return (
        totals.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= n)
        .orderBy("Month", "_rank")
        .select("Month", "CustLocation", "transaction_count", "total_amount", "avg_transaction_value")
    )


def report_time_of_day(customer: DataFrame, fact: DataFrame, literal: bool = False) -> DataFrame:
    """Transactions and mean amount per (part of day, age group).

    ``literal`` reproduces the original banding, which compares hours with HHMMSS bounds and so
    puts every transaction at Night.
    """
    band = time_of_day_literal if literal else time_of_day
    rows = _with_customer(fact, customer, "Age")
    return rows.groupBy(
        band(hour_of_day("TransactionTime")).alias("time_of_day"), age_group("Age").alias("age_group")
    ).agg(F.count(F.lit(1)).alias("transaction_count"), F.avg(AMOUNT).alias("avg_amount"))


def report_frequency(customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers per (gender, location, frequency band) with the mean total spent per customer."""
    per_customer = customers_with_activity(customer, fact)
    return per_customer.groupBy(
        "CustGender", "CustLocation", frequency_category("transaction_count").alias("frequency_category")
    ).agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.avg(F.col("_total").cast("double")).alias("avg_total_amount"),
    )


def quarterly_totals(fact: DataFrame, time: DataFrame, by=()) -> DataFrame:
    rows = _with_time(fact, time, "Year", "Quarter")
    return rows.groupBy(*by, "Year", "Quarter").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum(AMOUNT).alias("total_amount"),
    )


def with_growth(totals: DataFrame, by=(), growth_name: str = "growth") -> DataFrame:
    """Previous present quarter's total (per ``by`` group) and the percent change against it.

    The window runs over one row per quarter and group, so even the ungrouped form is small.
    """
    w = Window.partitionBy(*by).orderBy("Year", "Quarter") if by else Window.orderBy("Year", "Quarter")
    prev = F.lag("total_amount").over(w)
    return totals.withColumn("prev_quarter_amount", prev).withColumn(
        growth_name, percent_change("total_amount", "prev_quarter_amount")
    )


def report_quarterly_growth(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Quarterly count and total with the previous quarter's total and percent growth, in time order."""
    totals = quarterly_totals(fact, time)
    return with_growth(totals, growth_name="quarter_over_quarter_growth").orderBy("Year", "Quarter")


REPORTS = (
    "report_age_groups",
    "report_gender_quarter",
    "report_location_hour",
    "report_balance_segments",
    "report_top_locations",
    "report_time_of_day",
    "report_frequency",
    "report_quarterly_growth",
)


def all_reports(customer: DataFrame, fact: DataFrame, time: DataFrame) -> dict[str, DataFrame]:
    """The eight reports over one star."""
    return {
        "report_age_groups": report_age_groups(customer, fact, time),
        "report_gender_quarter": report_gender_quarter(customer, fact, time),
        "report_location_hour": report_location_hour(customer, fact),
        "report_balance_segments": report_balance_segments(customer, fact),
        "report_top_locations": report_top_locations(customer, fact, time),
        "report_time_of_day": report_time_of_day(customer, fact),
        "report_frequency": report_frequency(customer, fact),
        "report_quarterly_growth": report_quarterly_growth(fact, time),
    }
