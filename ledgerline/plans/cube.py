"""Spending totals with every subtotal over time, gender, age group and location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.bands import age_group

TIME = ("Year", "Quarter")
ATTRIBUTES = ("CustGender", "age_group", "CustLocation")


def spend_cube(customer: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per combination that occurs; a null in a grouping column stands for all its values.

    Time is summed by quarter, by year and overall, each of the three customer attributes by value and
    overall. Columns Year, Quarter, the attributes, transactions, customers (distinct), total_amount
    (exact to the cent) and avg_amount.

    Customers have one value of each attribute, so they can be counted once per period and then simply
    added up over attributes: no distinct count has to carry customers through the subtotals.
    """
    date = F.col("TransactionDate")
    amount = F.col("TransactionAmount").cast("decimal(38,6)")
    periods = fact.select("CustomerID", F.year(date).cast("bigint").alias("Year"), F.quarter(date).cast("bigint").alias("Quarter"), amount.alias("amount"))
    quarters = periods.groupBy("CustomerID", *TIME).agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
    # The customer leads the ROLLUP, so only the row over all customers is superfluous.
    active = quarters.rollup("CustomerID", *TIME).agg(F.sum("n").alias("n"), F.sum("total").alias("total")).where("CustomerID is not null")
    people = customer.select("CustomerID", "CustGender", age_group("Age").alias("age_group"), "CustLocation")
    sums = [F.sum("n").alias("n"), F.sum("total").alias("total")]
    finest = active.join(people, "CustomerID").groupBy(*TIME, *ATTRIBUTES).agg(*sums, F.count(F.lit(1)).alias("customers"))

    # Periods are summed already; their nulls must not be taken for subtotals of the cube.
    period = F.struct(*TIME).alias("period")
    cube = finest.select(period, *ATTRIBUTES, "n", "total", "customers").cube("period", *ATTRIBUTES)
    cube = cube.agg(*sums, F.sum("customers").alias("customers"), F.grouping("period").alias("_all")).where("_all = 0")
    return cube.select(
        "period.*",
        *ATTRIBUTES,
        F.col("n").alias("transactions"),
        "customers",
        F.round("total", 2).cast("double").alias("total_amount"),
        (F.col("total").cast("double") / F.col("n")).alias("avg_amount"),
    )
