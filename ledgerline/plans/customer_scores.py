"""Scores of customers for targeting and retention, from the reporting fact."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import part_bounds
from ledgerline.plans.reports import AMOUNT, per_customer_activity
from ledgerline.session import materialize

SCORES = 5


def customer_rfm(fact: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of each customer, each with a score from 1 to 5 (best).

    A score is 1 plus the fifths of all customers that are strictly worse, so equal values get equal
    scores. Columns CustomerID, recency_days (before the latest date in the fact), frequency, monetary and
    the three scores. Four exact bounds per value decide the scores; customers are never sorted as a whole.
    """
    last = fact.agg(F.max("TransactionDate").alias("_last"))
    activity = per_customer_activity(fact).crossJoin(F.broadcast(last))
    values = materialize(
        activity.select(
            "CustomerID",
            F.date_diff("_last", "last_date").cast("bigint").alias("recency_days"),
            F.col("transaction_count").alias("frequency"),
            F.round("_total", 2).cast("double").alias("monetary"),
        )
    )
    worth = {"recency": -F.col("recency_days"), "frequency": F.col("frequency"), "monetary": F.col("monetary")}
    scores = {}
    for name, value in worth.items():
        bounds = part_bounds(values.select(value.cast("double").alias("value")), "value", SCORES)
        passed = [F.when(value > F.lit(bound), 1).otherwise(0) for bound in bounds]
        scores[f"{name}_score"] = sum(passed, F.lit(1)).cast("int")
    return values.withColumns(scores)


# What a customer's behaviour before the cutoff says about the coming quarter.
FEATURES = ("gap", "log_gap", "log_count", "log_spend", "log_span", "recent", "recent_90", "pace")


def _behaviour(before: DataFrame, cutoff: Column) -> DataFrame:
    """One row of features per customer, from transactions before the cutoff."""
    age = F.date_diff(cutoff, F.col("TransactionDate"))
    per_customer = before.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.greatest(F.col(AMOUNT), F.lit(0.0))).alias("spend"),
        F.min(age).alias("since_last"),
        F.max(age).alias("since_first"),
        F.count_if(age <= 30).alias("n_30"),
        F.count_if(age <= 90).alias("n_90"),
    )
    expected = F.col("n") * 90 / F.greatest(F.col("since_first"), F.lit(90))
    return per_customer.select(
        "CustomerID",
        (F.col("since_last") / 365).alias("gap"),
        F.log1p("since_last").alias("log_gap"),
        F.log1p("n").alias("log_count"),
        F.log1p("spend").alias("log_spend"),
        F.log1p("since_first").alias("log_span"),
        F.log1p("n_30").alias("recent"),
        F.log1p("n_90").alias("recent_90"),
        F.exp(-expected).alias("pace"),
    )


def customer_churn_scores(fact: DataFrame, held_out_percent: int = 20) -> DataFrame:
    """The chance of each customer to make no transaction in the latest quarter, told from earlier ones.

    One row per customer with a transaction before that quarter: CustomerID, inactive (what happened),
    score (between 0 and 1) and held_out. A logistic regression learns the outcomes of customers that are
    not held out; who is held out depends on the id alone. Customers that all fared alike, or a fact
    without earlier quarters, need no model: then every score is their smoothed share of inactive ones.
    """
    cutoff = fact.agg(F.trunc(F.max("TransactionDate"), "quarter").alias("cutoff")).first()["cutoff"]
    before = F.col("TransactionDate") < F.lit(cutoff)
    active = fact.where(~before).select("CustomerID").distinct().withColumn("active", F.lit(True))
    known = _behaviour(fact.where(before), F.lit(cutoff)).join(active, "CustomerID", "left")
    held_out = F.pmod(F.xxhash64(F.lit("held out"), F.col("CustomerID")), F.lit(100)) < held_out_percent
    known = materialize(known.select("CustomerID", *FEATURES, F.col("active").isNull().alias("inactive"), held_out.alias("held_out")))

    learn = known.where(~F.col("held_out"))
    n, gone = learn.agg(F.count(F.lit(1)), F.count_if("inactive")).first()
    if gone in (0, n):
        return known.select("CustomerID", "inactive", F.lit((gone + 1) / (n + 2)).alias("score"), "held_out")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(labelCol="label", regParam=1e-4, maxIter=100)
    model = regression.fit(vectors.transform(learn).withColumn("label", F.col("inactive").cast("double")))
    weights = zip(FEATURES, model.coefficients.toArray().tolist(), strict=True)
    chance = 1 / (1 + F.exp(-sum((F.col(name) * weight for name, weight in weights), F.lit(model.intercept))))
    score = F.greatest(F.least(chance, F.lit(1 - 1e-6)), F.lit(1e-6)).alias("score")
    return known.select("CustomerID", "inactive", score, "held_out")
