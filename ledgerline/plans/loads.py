"""Loading the warehouse: staging appends, merges, incremental file loads and referential checks.

Merges are expressed as joins and unions (anti-join the keys being replaced, union the new
versions), so they run distributed and can be rerun without doubling rows.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ledgerline.operators.dedupe import first_per_key
from ledgerline.plans.cleaning import clean_landing
from ledgerline.schemas import CLEAN_COLUMNS, CUSTOMER_COLUMNS
from ledgerline.session import materialize

LOAD_LOG_SCHEMA = StructType(
    [
        StructField("run_id", LongType(), False),
        StructField("source_file", StringType(), False),
        StructField("attempt", IntegerType(), False),
        StructField("status", StringType(), False),
        StructField("started_at", TimestampType(), False),
        StructField("finished_at", TimestampType(), True),
        StructField("error_message", StringType(), True),
    ]
)


# --- staging ------------------------------------------------------------------------------------


def append_to_staging(rows: DataFrame, warehouse, name: str = "staging", batch_size: int = 1000) -> int:
    """Append rows (raw amount name kept) to the staging table; returns the rows appended."""
    return warehouse.append(name, rows.select(*CLEAN_COLUMNS), batch_size=batch_size)


def new_only(rows: DataFrame, staging: DataFrame) -> DataFrame:
    """Rows whose TransactionID is not staged yet."""
    return rows.join(staging.select("TransactionID").distinct(), "TransactionID", "left_anti").select(*CLEAN_COLUMNS)


def staging_distinct(staging: DataFrame) -> DataFrame:
    """Staging without whole-row repeats."""
    return staging.select(*CLEAN_COLUMNS).distinct()


def latest_feed_versions(feed_with_arrival: DataFrame) -> DataFrame:
    """One row per TransactionID of the cleaned feed: the latest arrival wins.

    Ties go to the greater source file, then the greater amount; the remaining columns only make
    the pick deterministic.
    """
    order = [F.col("landed_at").desc(), F.col("source_file").desc(), F.col("TransactionAmountINR").desc()]
    order += [F.col(c).desc() for c in CLEAN_COLUMNS if c not in ("TransactionID", "TransactionAmountINR")]
    return first_per_key(feed_with_arrival, "TransactionID", order)


def upsert_transactions(staging: DataFrame, feed_with_arrival: DataFrame) -> DataFrame:
    """Staging after merging the feed by TransactionID: feed winners replace or insert."""
    winners = materialize(latest_feed_versions(feed_with_arrival).select(*CLEAN_COLUMNS))
    kept = staging_distinct(staging).join(winners.select("TransactionID"), "TransactionID", "left_anti")
    return kept.unionByName(winners)


def reconcile(staging: DataFrame, feed: DataFrame) -> DataFrame:
    """Per TransactionID present on both sides: distinct versions on each side and whether any match."""
    s = staging_distinct(staging)
    f = feed.select(*CLEAN_COLUMNS).distinct()
    sv = s.groupBy("TransactionID").agg(F.count(F.lit(1)).alias("staging_versions"))
    fv = f.groupBy("TransactionID").agg(F.count(F.lit(1)).alias("feed_versions"))
    both = [F.col(f"s.{c}").eqNullSafe(F.col(f"f.{c}")) for c in CLEAN_COLUMNS]
    cond = both[0]
    for c in both[1:]:
        cond = cond & c
    matched = (
        s.alias("s")
        .join(f.alias("f"), cond)
        .select(F.col("s.TransactionID").alias("TransactionID"))
        .distinct()
        .withColumn("matches", F.lit(True))
    )
    return (
        sv.join(fv, "TransactionID")
        .join(matched, "TransactionID", "left")
        .select("TransactionID", "staging_versions", "feed_versions", F.coalesce("matches", F.lit(False)).alias("matches"))
    )


def orphan_customers(staging: DataFrame, customers: DataFrame) -> DataFrame:
    """Staged transactions' customers missing from the customer table, with rows and date span."""
    orphans = staging.join(customers.select("CustomerID").distinct(), "CustomerID", "left_anti")
    return orphans.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("TransactionDate").alias("first_date"),
        F.max("TransactionDate").alias("last_date"),
    )


# --- customer table merge -----------------------------------------------------------------------


def upsert_customers(previous: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new customer rows into the previous table with a change_kind per customer.

    inserted: only in the new rows; updated: any attribute differs; unchanged: identical; kept:
    only in the previous table (old values kept).
    """
    attrs = [c for c in CUSTOMER_COLUMNS if c != "CustomerID"]
    o = previous.select("CustomerID", *[F.col(c).alias(f"_o_{c}") for c in attrs], F.lit(True).alias("_in_old"))
    n = new.select("CustomerID", *[F.col(c).alias(f"_n_{c}") for c in attrs], F.lit(True).alias("_in_new"))
    j = o.join(n, "CustomerID", "full")
    differs = F.lit(False)
    for c in attrs:
        differs = differs | ~F.col(f"_o_{c}").eqNullSafe(F.col(f"_n_{c}"))
    kind = (
        F.when(F.col("_in_new").isNull(), "kept")
        .when(F.col("_in_old").isNull(), "inserted")
        .when(differs, "updated")
        .otherwise("unchanged")
    )
    cols = [F.when(F.col("_in_new"), F.col(f"_n_{c}")).otherwise(F.col(f"_o_{c}")).alias(c) for c in attrs]
    return j.select("CustomerID", *cols, kind.alias("change_kind"))


# --- landing files and load runs ----------------------------------------------------------------


def last_runs(load_log: DataFrame) -> DataFrame:
    """Each file's last run (highest attempt, then latest start, then highest run id) and its run count."""
    counts = load_log.groupBy("source_file").agg(F.count(F.lit(1)).alias("attempts"))
    last = first_per_key(load_log, "source_file", [F.desc("attempt"), F.desc("started_at"), F.desc("run_id")])
    return last.select("source_file", F.col("status").alias("last_status")).join(counts, "source_file")


def pending_files(landing: DataFrame, load_log: DataFrame) -> DataFrame:
    """Landing files whose last run did not succeed (or that never ran), with their history."""
    files = landing.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    runs = last_runs(load_log)
    joined = files.join(runs, "source_file", "left")
    return (
        joined.where(F.col("last_status").isNull() | (F.col("last_status") != "SUCCEEDED"))
        .select(
            "source_file",
            "lines",
            F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"),
            "last_status",
            "first_landed_at",
            "last_landed_at",
        )
        .orderBy("first_landed_at", "source_file")
    )


def load_log_orphans(load_log: DataFrame, landing: DataFrame) -> DataFrame:
    """Load runs whose file is no longer in the landing area."""
    present = landing.select("source_file").distinct()
    return load_log.join(present, "source_file", "left_anti").select("run_id", "source_file", "status", "started_at")


FACT_LOAD_COLUMNS = ["TransactionID", "TransactionDate", "TransactionTime", "TransactionAmount", "CustomerID", "source_file"]


def pending_fact_rows(landing: DataFrame, load_log: DataFrame) -> DataFrame:
    """Cleaned rows of the pending files, ready to append to the fact (repeats removed feed-wide)."""
    pending = materialize(pending_files(landing, load_log).select("source_file"))
    clean = clean_landing(landing, with_arrival=True)
    return clean.join(pending, "source_file", "left_semi").select(
        "TransactionID",
        "TransactionDate",
        "TransactionTime",
        F.col("TransactionAmountINR").alias("TransactionAmount"),
        "CustomerID",
        "source_file",
    )


def new_runs(pending: DataFrame, load_log: DataFrame, started: _dt.datetime) -> DataFrame:
    """A load run, still running, for each pending file (source_file and its attempts so far)."""
    next_id = load_log.agg(F.coalesce(F.max("run_id"), F.lit(0)).alias("m"))
    return pending.crossJoin(F.broadcast(next_id)).select(
        (F.col("m") + F.row_number().over(_by_file())).cast("bigint").alias("run_id"),
        "source_file",
        (F.col("attempts") + 1).cast("int").alias("attempt"),
        F.lit("RUNNING").alias("status"),
        F.lit(started).cast("timestamp").alias("started_at"),
        F.lit(None).cast("timestamp").alias("finished_at"),
        F.lit(None).cast("string").alias("error_message"),
    )


def run_incremental_load(
    spark: SparkSession,
    landing: DataFrame,
    load_log: DataFrame,
    warehouse,
    fact_name: str = "transaction_by_file",
    log_name: str = "load_log",
) -> dict:
    """Append the pending files' rows to the fact and record one run per file.

    The fact is partitioned by source file and written with dynamic partition overwrite, so a
    rerun after a stop rewrites a file's rows instead of doubling them. A run is first recorded as
    RUNNING, and marked SUCCEEDED (with its end time) only after the fact write has committed.
    Files whose last run succeeded are skipped. ``load_log`` is the run history so far; the log
    ``log_name`` in the warehouse gains one row per run.
    """
    rows = pending_fact_rows(landing, load_log)
    runs = new_runs(pending_files(landing, load_log), load_log, _dt.datetime.now(_dt.timezone.utc))
    # The runs of one load are one partition of the log, which the finished runs replace.
    runs = materialize(runs.withColumn("load", F.lit(uuid.uuid4().hex)))
    warehouse.write_partitions(log_name, runs, ["load"])
    appended = warehouse.write_partitions(fact_name, rows.hint("rebalance", "source_file"), ["source_file"])
    finished = _dt.datetime.now(_dt.timezone.utc)
    done = runs.withColumn("status", F.lit("SUCCEEDED")).withColumn("finished_at", F.lit(finished).cast("timestamp"))
    warehouse.write_partitions(log_name, done, ["load"])
    return {"rows_appended": appended, "files": runs.count()}


def _by_file():
    from pyspark.sql import Window

    # The pending-file list has one row per landing file: small, so one ordered window is fine.
    return Window.orderBy("source_file")
