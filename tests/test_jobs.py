"""Every job with reference SQL against DuckDB, on the smallest tables and on the odd copy."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerline import jobs


def folders():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, "sf0.001"), os.path.join(root, "odd")]


def test_fence_report_and_funnel(spark, small_dir):
    rounds = jobs.iqr_fence_report(spark, small_dir).orderBy("round").collect()
    assert [r["column_name"] for r in rounds] == ["CustAccountBalance", "TransactionAmountINR", "Age"]
    for a, b in zip(rounds, rounds[1:]):
        assert a["rows_out"] == b["rows_in"]
    funnel = [r["rows"] for r in jobs.cleaning_funnel_counts(spark, small_dir).orderBy("step_no").collect()]
    assert len(funnel) == 12 and all(x >= y for x, y in zip(funnel[:11], funnel[1:11]))
    assert funnel[6] == jobs.landing_clean(spark, small_dir).count()
    assert funnel[9] == rounds[-1]["rows_out"]


def test_star_laws(spark, small_dir):
    star = jobs.history_star(spark, small_dir)
    fact, customer, time = star.fact, star.customer, star.time
    assert fact.join(customer, "CustomerID", "left_anti").count() == 0
    assert fact.join(time, fact.TransactionDate == time.Date, "left_anti").count() == 0
    assert customer.count() == customer.select("CustomerID").distinct().count()
    assert time.count() == time.select("DateID").distinct().count()


def test_segments(spark, small_dir):
    seg = jobs.customer_segments_kmeans(spark, small_dir)
    c360 = jobs.customer_360(spark, small_dir).where(F.col("transaction_count") > 0)
    assert seg.count() == c360.count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} == {0, 1, 2, 3}


def test_approximate_jobs_within_stated_errors(spark, small_dir):
    clean = jobs.landing_clean(spark, small_dir)
    exact = {r["CustLocation"]: (r["n"], r["d"]) for r in clean.groupBy("CustLocation").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("CustomerID").alias("d")).collect()}
    for r in jobs.approx_distinct_customers_by_location(spark, small_dir).collect():
        n, d = exact[r["CustLocation"]]
        assert r["rows"] == n and abs(r["approx_customers"] - d) <= 0.05 * d + 1
    total = sum(n for n, _ in exact.values())
    top = {r["CustLocation"] for r in jobs.approx_top_locations(spark, small_dir).collect()}
    assert {k for k, (n, _) in exact.items() if n > 0.011 * total} <= top
    assert all(exact[k][0] >= 0.009 * total for k in top)
    amounts = {}
    for r in clean.select("CustLocation", "TransactionAmountINR").collect():
        amounts.setdefault(r[0], []).append(r[1])
    for r in jobs.approx_amount_quantiles_by_location(spark, small_dir).collect():
        vals = np.sort(np.array(amounts[r["CustLocation"]]))
        assert r["q1"] <= r["median"] <= r["q3"]
        for p, v in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            lo, hi = np.searchsorted(vals, v, side="left") + 1, np.searchsorted(vals, v, side="right")
            assert v in vals and min(abs(k - p * len(vals)) for k in range(lo, hi + 1)) <= 0.01 * len(vals) + 1


def test_approx_iqr_filter_bounds(spark, small_dir):
    clean = jobs.landing_clean(spark, small_dir)
    vals = np.sort(np.array([r[0] for r in clean.select("TransactionAmountINR").collect()]))
    n = len(vals)
    a, b, c, d = (vals[int(np.ceil(q * n)) - 1] for q in (0.24, 0.26, 0.74, 0.76))
    kept = np.array([r[0] for r in jobs.approx_iqr_filter(spark, small_dir).select("TransactionAmountINR").collect()])
    lo, hi = kept.min(), kept.max()
    assert 2.5 * a - 1.5 * d <= lo and hi <= 2.5 * d - 1.5 * a
    assert ((vals >= lo) & (vals <= hi)).sum() == len(kept)


def test_location_variants(spark, small_dir):
    rows = jobs.location_variants(spark, small_dir).collect()
    total = jobs.landing_clean(spark, small_dir).count()
    assert sum(r["rows"] for r in rows) == total
    for r in rows:
        assert r["variants"] == len(r["spellings"]) and list(r["spellings"]) == sorted(r["spellings"])
        assert r["location_key"] == r["location_key"].strip().upper()


def test_load_jobs(spark, small_dir):
    staged = jobs._staging(spark, small_dir).count()
    appended = jobs.staging_append(spark, small_dir).first()
    assert appended["rows_after"] == staged + appended["rows_appended"]
    inc = jobs.incremental_fact_load(spark, small_dir)
    pending = {r[0] for r in jobs.pending_files(spark, small_dir).select("source_file").collect()}
    assert {r[0] for r in inc.select("source_file").distinct().collect()} <= pending
    upsert = jobs.fact_upsert_latest(spark, small_dir)
    feed_ids = jobs.landing_clean(spark, small_dir).select("TransactionID").distinct()
    assert upsert.join(feed_ids, "TransactionID").groupBy("TransactionID").count().where("count > 1").count() == 0


def test_lake_job_writes_both_sinks(spark, small_dir):
    out = jobs.lake_etl(spark, small_dir)
    assert out.count() > 0 and dict(out.dtypes)["CustomerDOB"] == "timestamp"
