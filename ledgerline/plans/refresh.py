"""The nightly run: every table of the warehouse brought up to date with the files that landed since.

All new versions are worked out from the tables as they are, then put in place together (see
``ledgerline.sources.changes``). A run that stops before that leaves every table as it was and is simply
run again; a run that stops while tables are being put in place is finished by the next one.

Staged transactions are kept by month, and only months with a changed transaction are written anew.
Quarantined lines and load runs are added as a partition for each run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.nulls import null_tokens_to_null
from ledgerline.operators.dedupe import latest_per_customer
from ledgerline.plans.cleaning import clean_landing, quarantine
from ledgerline.plans.loads import latest_feed_versions, new_runs, pending_files
from ledgerline.plans.star import dim_time
from ledgerline.schemas import CLEAN_COLUMNS, CUSTOMER_COLUMNS
from ledgerline.session import materialize
from ledgerline.sources.changes import Changes, unfinished
from ledgerline.sources.sinks import FolderWarehouse, run_writes

STAGING, CUSTOMERS, QUARANTINE, LOG, TIME = "txn_staging", "customer_dim_prev", "quarantine", "load_log", "dim_time"
REPORTED = (STAGING, CUSTOMERS, QUARANTINE, LOG)


def _month() -> Column:
    """Year and month of the transaction as one number, the partition of a staged row."""
    date = F.col("TransactionDate")
    return F.coalesce(F.year(date) * 100 + F.month(date), F.lit(0)).alias("month")


def create_warehouse(warehouse: FolderWarehouse, staging: DataFrame, customers: DataFrame, load_log: DataFrame) -> None:
    """Write first versions of the tables, laid out for ``refresh_warehouse``."""
    by_month = staging.select(*CLEAN_COLUMNS, _month()).hint("rebalance", "month")
    first_log = load_log.withColumn("load", F.lit("first"))
    run_writes({
        STAGING: lambda: warehouse.write_partitions(STAGING, by_month, ["month"]),
        CUSTOMERS: lambda: warehouse.replace(CUSTOMERS, customers.select(*CUSTOMER_COLUMNS)),
        LOG: lambda: warehouse.write_partitions(LOG, first_log, ["load"]),
    })


def related_lines(landing: DataFrame, pending: DataFrame) -> DataFrame:
    """Lines that share a TransactionID, or the lack of one, with a line of a pending file.

    Repeats and corrections of a line all have its TransactionID, so nothing else bears on what the
    pending files change.
    """
    key = F.coalesce(null_tokens_to_null("TransactionID"), F.lit("")).alias("_key")
    keys = landing.join(pending.select("source_file"), "source_file", "left_semi").select(key).distinct()
    return landing.select("*", key).join(keys, "_key", "left_semi").drop("_key")


def _rows(spark: SparkSession, warehouse: FolderWarehouse) -> dict[str, int]:
    return {name: warehouse.read(spark, name).count() if warehouse.exists(spark, name) else 0 for name in REPORTED}


def _prepare(spark: SparkSession, landing: DataFrame, warehouse: FolderWarehouse) -> Changes | None:
    """Work out and write every new version. Returns the prepared change, or None if no file is pending."""
    started = dt.datetime.now(dt.timezone.utc)
    log = warehouse.read(spark, LOG)
    pending = materialize(pending_files(landing, log).select("source_file", "attempts"))
    if pending.isEmpty():
        return None
    change = Changes(spark, warehouse.root)
    before = _rows(spark, warehouse)

    lines = materialize(related_lines(landing, pending))
    versions = latest_feed_versions(clean_landing(lines, with_arrival=True))
    applied = materialize(versions.join(pending, "source_file", "left_semi").select(*CLEAN_COLUMNS, _month()))

    staging = warehouse.read(spark, STAGING)
    replaced = materialize(staging.join(applied, "TransactionID", "left_semi").select("TransactionID", "month").distinct())
    # One number for each calendar month at most.
    months = sorted(r["month"] for r in replaced.select("month").union(applied.select("month")).distinct().collect())
    stays = staging.where(F.col("month").isin(months)).join(applied, "TransactionID", "left_anti")
    renewed = stays.select(*CLEAN_COLUMNS, "month").unionByName(applied).hint("rebalance", "month")
    renewed.write.partitionBy("month").parquet(change.fresh(STAGING))
    staged = staging.where(~F.col("month").isin(months)).select(*CLEAN_COLUMNS)
    if months:
        staged = staged.unionByName(spark.read.schema(renewed.schema).parquet(change.fresh(STAGING)).select(*CLEAN_COLUMNS))

    old_customers = warehouse.read(spark, CUSTOMERS)
    touched = materialize(applied.select("CustomerID").distinct())
    latest = latest_per_customer(staged.join(touched, "CustomerID", "left_semi")).select(*CUSTOMER_COLUMNS)
    customers = old_customers.join(touched, "CustomerID", "left_anti").select(*CUSTOMER_COLUMNS).unionByName(latest)

    rejected = quarantine(lines).join(pending, "source_file", "left_semi")
    runs = new_runs(pending, log, started).withColumns(
        {"status": F.lit("SUCCEEDED"), "finished_at": F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")}
    )
    load = f"load={change.name}"
    run_writes({
        name: lambda df=df, path=change.fresh(name): df.write.parquet(path)
        for name, df in ((CUSTOMERS, customers), (TIME, dim_time(staged)), (f"{QUARANTINE}/{load}", rejected), (f"{LOG}/{load}", runs))
    })
    updated = {STAGING: replaced.select("TransactionID").distinct().count(), CUSTOMERS: old_customers.join(touched, "CustomerID", "left_semi").count()}
    inserted = {
        STAGING: applied.count() - updated[STAGING],
        CUSTOMERS: touched.count() - updated[CUSTOMERS],
        QUARANTINE: spark.read.parquet(change.fresh(f"{QUARANTINE}/{load}")).count(),
        LOG: pending.count(),
    }
    # The runs come last: a file counts as loaded only once its rows are in place.
    targets = [*(f"{STAGING}/month={month}" for month in months), CUSTOMERS, TIME, f"{QUARANTINE}/{load}", f"{LOG}/{load}"]
    return change.prepare(targets, {name: [before[name], inserted.get(name, 0), updated.get(name, 0)] for name in REPORTED})


def refresh_warehouse(spark: SparkSession, landing: DataFrame, warehouse: FolderWarehouse) -> DataFrame:
    """Bring staging, customers, calendar, quarantine and load log up to date with every pending file.

    A transaction of a pending file that wins over all other versions replaces its TransactionID's
    staged rows, or is inserted. Its customer takes the values of their latest staged row. Rejected lines
    of the pending files are quarantined with their reason, and each file gets a successful run.

    A run that an earlier stop left half published is finished first, and then this call does only that;
    call again for files that landed since. Returns a row per table: rows_before, inserted, updated and
    rows_after. Without pending files nothing is written.
    """
    note = {}
    for change in unfinished(spark, warehouse.root):
        note = change.publish() or note
    if not note:
        change = _prepare(spark, landing, warehouse)
        note = change.publish() if change else {name: [rows, 0, 0] for name, rows in _rows(spark, warehouse).items()}
    after = _rows(spark, warehouse)
    rows = [(name, *note[name], after[name]) for name in REPORTED]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, inserted bigint, updated bigint, rows_after bigint")
