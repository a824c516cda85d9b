import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import loads
from ledgerline.schemas import CLEAN_COLUMNS
from ledgerline.sources.sinks import FolderWarehouse

D = dt.date
CLEAN = "TransactionID string, CustomerID string, CustomerDOB date, CustGender string, CustLocation string, CustAccountBalance double, TransactionDate date, TransactionTime bigint, TransactionAmountINR double, Age bigint"


def row(tid, amount, cust="C1"):
    return (tid, cust, D(1990, 1, 1), "M", "X", 100.0, D(2024, 1, 1), 120000, amount, 34)


def test_customer_upsert_kinds_and_rerun(spark):
    old = spark.createDataFrame([("A", 30, "M", "X", 1.0), ("B", 40, "F", "Y", 2.0), ("C", 50, "F", "Z", 3.0)],
                                "CustomerID string, Age bigint, CustGender string, CustLocation string, CustAccountBalance double")
    new = spark.createDataFrame([("A", 30, "M", "X", 1.0), ("B", 40, "F", "y", 2.0), ("D", 20, "M", "Q", 4.0)], old.schema)
    merged = loads.upsert_customers(old, new)
    kinds = {r["CustomerID"]: r["change_kind"] for r in merged.collect()}
    assert kinds == {"A": "unchanged", "B": "updated", "C": "kept", "D": "inserted"}
    again = loads.upsert_customers(merged.drop("change_kind"), new)
    assert {r["change_kind"] for r in again.collect()} <= {"unchanged", "kept"}


def test_fact_upsert_latest_wins_and_is_idempotent(spark):
    staging = spark.createDataFrame([row("T1", 1.0), row("T1", 1.0), row("T2", 2.0)], CLEAN)
    t = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame(
        [row("T1", 5.0) + ("f1", t), row("T1", 6.0) + ("f2", t + dt.timedelta(days=1)), row("T3", 3.0) + ("f1", t)],
        CLEAN + ", source_file string, landed_at timestamp",
    )
    merged = loads.upsert_transactions(staging, feed)
    got = sorted((r["TransactionID"], r["TransactionAmountINR"]) for r in merged.collect())
    assert got == [("T1", 6.0), ("T2", 2.0), ("T3", 3.0)]
    twice = loads.upsert_transactions(merged, feed)
    assert sorted(twice.collect()) == sorted(merged.collect())


def test_staging_append_doubles_on_rerun_and_new_only_does_not(spark, scratch):
    wh = FolderWarehouse(scratch)
    rows = spark.createDataFrame([row("T1", 1.0), row("T2", 2.0)], CLEAN)
    assert loads.append_to_staging(rows, wh) == 2
    assert loads.append_to_staging(rows, wh) == 2
    assert wh.read(spark, "staging").count() == 4
    assert loads.new_only(rows, wh.read(spark, "staging")).count() == 0


def test_pending_files_and_orphans(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    landing = spark.createDataFrame([("a.csv", t), ("a.csv", t), ("b.csv", t), ("c.csv", t)], "source_file string, landed_at timestamp")
    log = spark.createDataFrame(
        [(1, "a.csv", 1, "FAILED", t, None, "boom"), (2, "a.csv", 2, "SUCCEEDED", t, t, None),
         (3, "b.csv", 1, "RUNNING", t, None, None), (4, "gone.csv", 1, "SUCCEEDED", t, t, None)],
        loads.LOAD_LOG_SCHEMA,
    )
    pending = {r["source_file"]: (r["attempts"], r["last_status"]) for r in loads.pending_files(landing, log).collect()}
    assert pending == {"b.csv": (1, "RUNNING"), "c.csv": (0, None)}
    assert [r["run_id"] for r in loads.load_log_orphans(log, landing).collect()] == [4]


def test_reconcile(spark):
    staging = spark.createDataFrame([row("T1", 1.0), row("T2", 2.0), row("T2", 2.5)], CLEAN)
    feed = spark.createDataFrame([row("T1", 1.0), row("T2", 3.0), row("T9", 1.0)], CLEAN)
    got = {r["TransactionID"]: (r["staging_versions"], r["feed_versions"], r["matches"]) for r in loads.reconcile(staging, feed).collect()}
    assert got == {"T1": (1, 1, True), "T2": (2, 1, False)}


def test_orphan_customers(spark):
    staging = spark.createDataFrame([row("T1", 1.0, "C1"), row("T2", 1.0, "C2"), row("T3", 1.0, "C2")], CLEAN)
    cust = spark.createDataFrame([("C1",)], "CustomerID string")
    got = [(r["CustomerID"], r["rows"]) for r in loads.orphan_customers(staging, cust).collect()]
    assert got == [("C2", 2)]


def test_incremental_load_is_restart_safe(spark, scratch):
    from helpers import landing_rows
    from ledgerline.plans.loads import LOAD_LOG_SCHEMA, run_incremental_load

    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up lines in three delivered files; the first file was loaded before.
    landing = landing_rows(spark, [
        {"TransactionID": "T1", "source_file": "f1.csv"},
        {"TransactionID": "T2", "source_file": "f2.csv"},
        {"TransactionID": "T1", "source_file": "f3.csv", "landed_at": t + dt.timedelta(days=30)},  # repeat of f1
        {"TransactionID": "T3", "source_file": "f3.csv"},
    ])
    log = spark.createDataFrame([(1, "f1.csv", 1, "SUCCEEDED", t, t, None)], LOAD_LOG_SCHEMA)
    wh = FolderWarehouse(scratch)
    first = run_incremental_load(spark, landing, log, wh)
    fact = wh.read(spark, "transaction_by_file")
    assert sorted(r["TransactionID"] for r in fact.collect()) == ["T2", "T3"]
    assert first["files"] == 2
    # A rerun after a stop before the runs were marked done rewrites the same partitions.
    run_incremental_load(spark, landing, log, wh)
    assert sorted(r["TransactionID"] for r in wh.read(spark, "transaction_by_file").collect()) == ["T2", "T3"]
    # With the recorded runs as history nothing is pending.
    history = log.unionByName(wh.read(spark, "load_log").select(*log.columns))
    assert loads.pending_files(landing, history).count() == 0


def test_a_load_with_its_own_log_appends_nothing(spark, scratch):
    from helpers import landing_rows
    from ledgerline.plans.loads import LOAD_LOG_SCHEMA, run_incremental_load

    landing = landing_rows(spark, [{"TransactionID": f"T{i}", "source_file": f"f{i}.csv"} for i in range(4)])
    wh = FolderWarehouse(scratch)
    assert run_incremental_load(spark, landing, spark.createDataFrame([], LOAD_LOG_SCHEMA), wh) == {"rows_appended": 4, "files": 4}
    log = wh.read(spark, "load_log")
    assert sorted((r["source_file"], r["attempt"], r["status"]) for r in log.collect()) == [(f"f{i}.csv", 1, "SUCCEEDED") for i in range(4)]
    assert run_incremental_load(spark, landing, log.drop("load"), wh) == {"rows_appended": 0, "files": 0}
    assert wh.read(spark, "transaction_by_file").count() == 4


def test_replace_a_table_by_rows_of_its_own(spark, scratch):
    wh = FolderWarehouse(scratch)
    wh.replace("numbers", spark.range(10))
    assert wh.replace("numbers", wh.read(spark, "numbers").where("id > 6")) == 3
    assert sorted(r["id"] for r in wh.read(spark, "numbers").collect()) == [7, 8, 9]
    broken = wh.read(spark, "numbers").select(F.when(F.col("id") < 9, F.col("id")).otherwise(F.raise_error(F.lit("stop"))).alias("id"))
    with pytest.raises(Exception, match="stop"):
        wh.replace("numbers", broken)
    assert wh.read(spark, "numbers").count() == 3
