"""Customer and location analytics over the cleaned rows and the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from ledgerline.functions.bands import age_group, balance_category, frequency_category, hour_of_day
from ledgerline.functions.dates import age_exact, utc_date
from ledgerline.functions.money import money_sum
from ledgerline.functions.text import location_key
from ledgerline.operators.quantiles import exact_quantiles, iqr_fences
from ledgerline.plans.reports import (
    AMOUNT,
    _with_customer,
    customers_with_activity,
    location_month_totals,
    quarterly_totals,
    with_growth,
)


def customer_360(customer: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per customer: demographics, bands and lifetime activity."""
    c = customers_with_activity(customer, fact)
    return c.select(
        "CustomerID",
        "Age",
        age_group("Age").alias("age_group"),
        "CustGender",
        "CustLocation",
        "CustAccountBalance",
        balance_category("CustAccountBalance").alias("balance_category"),
        "transaction_count",
        F.round(F.col("_total"), 2).cast("double").alias("total_amount"),
        "avg_amount",
        "first_date",
        "last_date",
        frequency_category("transaction_count").alias("frequency_category"),
    )


def age_balance_matrix(c360: DataFrame) -> DataFrame:
    """Customers, transactions and spend per (age group, balance band)."""
    return c360.groupBy("age_group", "balance_category").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("transaction_count").cast("bigint").alias("transactions"),
        money_sum("total_amount").alias("total_amount"),
    )


def location_month_ranking(customer: DataFrame, fact: DataFrame, time: DataFrame) -> DataFrame:
    """Every location ranked by spend within each (year, month); ties by location text."""
    totals = location_month_totals(customer, fact, time, by_year=True)
    w = Window.partitionBy("Year", "Month").orderBy(F.desc("total_amount"), "CustLocation")
    return totals.withColumn("ranking", F.row_number().over(w))


def hour_profile_by_age_group(customer: DataFrame, fact: DataFrame) -> DataFrame:
    """Transactions per (age group, hour) and each hour's share of its age group."""
    rows = _with_customer(fact, customer, "Age")
    counts = rows.groupBy(age_group("Age").alias("age_group"), hour_of_day("TransactionTime").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("transactions")
    )
    total = F.sum("transactions").over(Window.partitionBy("age_group"))
    return counts.withColumn("share", F.col("transactions") / total)


def quarterly_growth_by(customer: DataFrame, fact: DataFrame, time: DataFrame, column: str) -> DataFrame:
    """Quarter-over-quarter growth computed separately per value of a customer column."""
    rows = _with_customer(fact, customer, column)
    totals = quarterly_totals(rows, time, by=[column])
    return with_growth(totals, by=[column]).select(
        column, "Year", "Quarter", "transaction_count", "total_amount", "prev_quarter_amount", "growth"
    )


def monthly_new_customers(fact: DataFrame) -> DataFrame:
    """Customers per month of their first transaction, and what they spent in that month."""
    monthly = fact.groupBy(
        "CustomerID", F.year("TransactionDate").alias("Year"), F.month("TransactionDate").alias("Month")
    ).agg(F.sum(F.col(AMOUNT).cast("decimal(38,6)")).alias("_spent"))
    first = monthly.groupBy("CustomerID").agg(F.min(F.struct("Year", "Month", "_spent")).alias("_f"))
    return first.groupBy(
        F.col("_f.Year").cast("bigint").alias("Year"), F.col("_f.Month").cast("bigint").alias("Month")
    ).agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.round(F.sum("_f._spent"), 2).cast("double").alias("first_month_amount"),
    )


def daily_activity(fact: DataFrame, time: DataFrame) -> DataFrame:
    """Daily transactions, distinct customers and total, keyed by the calendar table's DateID."""
    daily = fact.groupBy("TransactionDate").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_distinct("CustomerID").alias("customers"),
        money_sum(AMOUNT).alias("total_amount"),
    )
    t = time.select("DateID", F.col("Date"))
    return F.broadcast(t).join(daily, t["Date"] == daily["TransactionDate"]).select(
        "DateID", "Date", "transactions", "customers", "total_amount"
    )


def balance_band_migration(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Customers per (old band, new band) among those in both customer tables."""
    old = previous.select("CustomerID", balance_category("CustAccountBalance").alias("old_band"))
    new = current.select("CustomerID", balance_category("CustAccountBalance").alias("new_band"))
    return old.join(new, "CustomerID").groupBy("old_band", "new_band").agg(F.count(F.lit(1)).alias("customers"))


# --- analyses of the cleaned rows ---------------------------------------------------------------


def with_exact_age(clean: DataFrame) -> DataFrame:
    """Completed years on the transaction day next to the year-difference age."""
    return clean.select(
        "TransactionID",
        "CustomerID",
        "CustomerDOB",
        "TransactionDate",
        "Age",
        age_exact("CustomerDOB", "TransactionDate").alias("age_exact"),
    )


def customer_attribute_conflicts(clean: DataFrame) -> DataFrame:
    """Customers whose rows disagree on birth date, gender or location."""
    per = clean.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("CustomerDOB").alias("dob_values"),
        F.count_distinct("CustGender").alias("gender_values"),
        F.count_distinct("CustLocation").alias("location_values"),
    )
    return per.where((F.col("dob_values") > 1) | (F.col("gender_values") > 1) | (F.col("location_values") > 1))


def late_arrivals(clean_with_arrival: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per (year, month) of the transaction: rows, late rows and the largest delay in days."""
    days_late = F.datediff(utc_date("landed_at"), F.col("TransactionDate"))
    rows = clean_with_arrival.withColumn("_late", days_late)
    return rows.groupBy(
        F.year("TransactionDate").cast("bigint").alias("Year"), F.month("TransactionDate").cast("bigint").alias("Month")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_late") > late_after_days).alias("late_rows"),
        F.max("_late").cast("bigint").alias("max_days_late"),
    )


def location_variants(clean: DataFrame) -> DataFrame:
    """Location spellings grouped by a key that ignores case, spacing and Unicode composition.

    The key (NFC form, trimmed, inner white space collapsed, upper case) is computed once per
    distinct spelling, after a map-side combined count, so the Python step sees only the small
    set of spellings.
    """
    spellings = clean.groupBy("CustLocation").agg(F.count(F.lit(1)).alias("_n"))
    keyed = spellings.withColumn("location_key", location_key("CustLocation"))
    return keyed.groupBy("location_key").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
        F.array_sort(F.collect_list("CustLocation")).cast(ArrayType(StringType())).alias("spellings"),
    )


def amount_quartiles_by_location(clean: DataFrame) -> DataFrame:
    """Exact quartiles and median of the amount per exact location text."""
    q = exact_quantiles(clean, "TransactionAmountINR", [0.25, 0.5, 0.75], by=["CustLocation"], names=["q1", "median", "q3"])
    return q.select("CustLocation", F.col("n").alias("rows"), "q1", "median", "q3")


def amount_outliers_by_location(clean: DataFrame) -> DataFrame:
    """Per location: rows, its own amount fences and how many rows fall outside them."""
    fences = iqr_fences(clean, "TransactionAmountINR", by=["CustLocation"])
    joined = clean.select("CustLocation", "TransactionAmountINR").join(fences, "CustLocation")
    outside = (F.col("TransactionAmountINR") < F.col("lower")) | (F.col("TransactionAmountINR") > F.col("upper"))
    return joined.groupBy("CustLocation").agg(
        F.count(F.lit(1)).alias("rows"),
        F.first("lower").alias("lower"),
        F.first("upper").alias("upper"),
        F.count_if(outside).alias("outliers"),
    )


def amount_outliers_by_customer(clean: DataFrame, min_rows: int = 4) -> DataFrame:
    """Transactions outside their own customer's amount fences (customers with at least ``min_rows``)."""
    fences = iqr_fences(clean, "TransactionAmountINR", by=["CustomerID"]).where(F.col("n") >= min_rows)
    rows = clean.select("TransactionID", "CustomerID", F.col("TransactionAmountINR").alias("amount"))
    joined = rows.join(fences.select("CustomerID", "lower", "upper"), "CustomerID")
    return joined.where((F.col("amount") < F.col("lower")) | (F.col("amount") > F.col("upper"))).select(
        "TransactionID", "CustomerID", "amount", "lower", "upper"
    )


def mode_per_key(clean: DataFrame, key: str = "CustomerID") -> DataFrame:
    """Most common location text and birth date per customer; ties go to the smallest value."""

    def mode_of(column):
        counts = clean.groupBy(key, column).agg(F.count(F.lit(1)).alias("_n"))
        w = Window.partitionBy(key).orderBy(F.desc("_n"), F.asc(column))
        return counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(key, column)

    rows = clean.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return mode_of("CustLocation").join(mode_of("CustomerDOB"), key).join(rows, key).select(
        key, "CustLocation", "CustomerDOB", "rows"
    )


def mode_fill(clean: DataFrame, column: str = "CustLocation", key: str = "CustomerID") -> DataFrame:
    """Every row with ``column`` replaced by its customer's most common value (ties: smallest)."""
    counts = clean.groupBy(key, column).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(F.desc("_n"), F.asc(column))
    modes = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select(
        key, F.col(column).alias("_mode")
    )
    cols = [F.col("_mode").alias(column) if c == column else F.col(c) for c in clean.columns]
    return clean.join(modes, key).select(*cols)
