"""Job entry points: each takes a SparkSession and the folder holding the warehouse tables.

The folder holds ``txn_landing``, ``txn_staging``, ``load_log`` and ``customer_dim_prev`` as
Parquet. Every function reads what it needs from there and returns a DataFrame; jobs that load
tables write them to a fresh working warehouse inside the session's checkpoint folder and return
what they loaded.

Jobs that pass over the cleaned rows more than once write them to the session's checkpoint folder first,
so the feed is cleaned once for each job.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import approx, profiling
from ledgerline.operators.dedupe import duplicate_count as _duplicate_count
from ledgerline.operators.dedupe import latest_per_customer
from ledgerline.operators.quantiles import iqr_filter as _iqr_filter
from ledgerline.operators.segments import kmeans_segments
from ledgerline.plans import (
    analytics,
    audits,
    cleaning,
    cube,
    customer_scores,
    erasure,
    history,
    loads,
    pipelines,
    refresh,
    reports,
    strict,
    velocity,
)
from ledgerline.plans.star import Star, dim_customer_latest, dim_time, dim_transaction
from ledgerline.schemas import CLEAN_COLUMNS, CUSTOMER_COLUMNS, RAW_FIELDS
from ledgerline.session import materialize
from ledgerline.sources.landing import read_landing, read_raw_csv, read_table
from ledgerline.sources.sinks import CatalogWarehouse, run_writes, scratch_warehouse

logger = logging.getLogger(__name__)


def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing(spark, folder)


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean_landing(_landing(spark, folder))


def curated_survivors(spark: SparkSession, folder: str) -> pipelines.CuratedResult:
    """Validated rows after the three outlier rounds, computed from the feed as it is now."""
    return pipelines.curated_survivors(_landing(spark, folder))


def history_star(spark: SparkSession, folder: str) -> Star:
    """The reporting star: every surviving transaction, each customer's latest row, the dates."""
    return pipelines.keep_history_star(curated_survivors(spark, folder).survivors)


# --- cleaning -----------------------------------------------------------------------------------


def landing_clean(spark, folder):
    """Typed, plausible transactions with an age (fullest profile, before outlier removal)."""
    return _clean(spark, folder)


def landing_quarantine(spark, folder):
    """Rejected landing lines with their first failed rule; also writes the clean and quarantine tables."""
    landing = _landing(spark, folder)
    lines = materialize(cleaning.classify_landing_lines(landing))
    wh = scratch_warehouse(spark, "quarantine")
    accepted = (
        lines.where(F.col("reason").isNull()).select(
            "TransactionID",
            "CustomerID",
            F.col("_dob").alias("CustomerDOB"),
            "CustGender",
            "CustLocation",
            F.col("_bal").alias("CustAccountBalance"),
            F.col("_txn").alias("TransactionDate"),
            F.col("_time").alias("TransactionTime"),
            F.col("_amt").alias("TransactionAmountINR"),
            F.col("_age").alias("Age"),
        )
    )
    rejected = lines.where(F.col("reason").isNotNull()).select(*RAW_FIELDS, "source_file", "landed_at", "reason")
    run_writes({"clean": lambda: wh.replace("clean", accepted), "quarantine": lambda: wh.replace("quarantine", rejected)})
    return wh.read(spark, "quarantine")


def data_quality_by_file(spark, folder):
    """Per delivered file: lines, accepted lines and rejections per reason."""
    return cleaning.quality_by_file(_landing(spark, folder))


def cleaning_funnel_counts(spark, folder):
    """Rows left after each step of the curated job, from the raw feed to the time table's dates."""
    landing = _landing(spark, folder)
    first = cleaning.stage_counts(landing)
    result = curated_survivors(spark, folder)
    latest = latest_per_customer(result.survivors)
    later = [(8 + i, f"{r['column_name']}", r["rows_out"]) for i, r in enumerate(result.rounds)]
    names = {"CustAccountBalance": "balance_fence", "TransactionAmountINR": "amount_fence", "Age": "age_fence"}
    later = [(n, names.get(s, s), rows) for n, s, rows in later]
    tail = spark.createDataFrame(later, "step_no int, step string, rows bigint")
    counts = latest.agg(
        F.count(F.lit(1)).alias("latest"), F.count_distinct("TransactionDate").alias("dates")
    )
    last = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit(11).alias("step_no"), F.lit("latest_per_customer").alias("step"), F.col("latest").cast("bigint").alias("rows")),
                F.struct(F.lit(12).alias("step_no"), F.lit("time_dates").alias("step"), F.col("dates").cast("bigint").alias("rows")),
            )
        ).alias("s")
    ).select("s.*")
    return first.select(F.col("step_no").cast("int"), "step", "rows").unionByName(tail).unionByName(last)


def late_arrivals_report(spark, folder):
    """Per transaction month: cleaned rows, rows that landed more than two days late, largest delay."""
    return analytics.late_arrivals(cleaning.clean_landing(_landing(spark, folder), with_arrival=True))


def location_variants(spark, folder):
    """Location spellings that differ only in case, spacing or Unicode form."""
    return analytics.location_variants(_clean(spark, folder))


def customer_attribute_conflicts(spark, folder):
    """Customers whose cleaned rows disagree on birth date, gender or location."""
    return analytics.customer_attribute_conflicts(_clean(spark, folder))


def age_exact(spark, folder):
    """Completed-years age next to the year-difference age."""
    return analytics.with_exact_age(_clean(spark, folder))


def strict_load_check(spark, folder):
    """Every delivered balance, amount and birth date that a strict load would stop at."""
    return strict.unreadable_values(_landing(spark, folder))


def age_rule_audit(spark, folder):
    """Summary of the rows the age rule drops."""
    return audits.age_rule_audit(_landing(spark, folder))


def century_repair_audit(spark, folder):
    """Birth dates moved back a century, per birth year as read."""
    return audits.century_repair_audit(_landing(spark, folder))


def wrap_negative_age(spark, folder):
    """Age from unrepaired dates with 100 added to negative ages."""
    return audits.wrap_negative_age(_landing(spark, folder))


def date_policy_disagreements(spark, folder):
    """Agreement of day-first and month-first readings of the raw dates."""
    return audits.date_policy_disagreements(_landing(spark, folder))


def mode_per_key(spark, folder):
    """Most common location and birth date per customer."""
    return analytics.mode_per_key(materialize(_clean(spark, folder)))


def mode_fill(spark, folder):
    """Cleaned rows with each location replaced by its customer's most common one."""
    return analytics.mode_fill(materialize(_clean(spark, folder)))


# --- outliers and quantiles ---------------------------------------------------------------------


def iqr_filter(spark, folder):
    """Cleaned rows within the overall interquartile fences of the amount."""
    return _iqr_filter(materialize(_clean(spark, folder)), "TransactionAmountINR")


def iqr_filter_sequential(spark, folder):
    """Cleaned rows surviving the balance, amount and age interquartile rounds in turn."""
    return curated_survivors(spark, folder).survivors


def iqr_fence_report(spark, folder):
    """Quartiles, fences and row counts of each sequential outlier round."""
    rounds = curated_survivors(spark, folder).rounds
    rows = [
        (r["round"], r["column_name"], r["rows_in"], r["q1"], r["q3"], r["lower"], r["upper"], r["rows_out"])
        for r in rounds
    ]
    schema = "round int, column_name string, rows_in bigint, q1 double, q3 double, lower double, upper double, rows_out bigint"
    return spark.createDataFrame(rows, schema)


def amount_quartiles_by_location(spark, folder):
    """Exact amount quartiles and median per location."""
    return analytics.amount_quartiles_by_location(materialize(_clean(spark, folder)))


def amount_outliers_by_location(spark, folder):
    """Per location: its own amount fences and the rows outside them."""
    return analytics.amount_outliers_by_location(materialize(_clean(spark, folder)))


def amount_outliers_by_customer(spark, folder):
    """Transactions outside their own customer's amount fences."""
    clean = _clean(spark, folder).select("TransactionID", "CustomerID", "TransactionAmountINR")
    return analytics.amount_outliers_by_customer(materialize(clean))


def approx_distinct_customers_by_location(spark, folder):
    """Rows and estimated distinct customers per location."""
    return approx.approx_distinct_by(_clean(spark, folder), "CustLocation", "CustomerID")


def approx_amount_quantiles_by_location(spark, folder):
    """Rows and sketch quartiles and median of the amount per location."""
    return approx.approx_quantiles_by(
        _clean(spark, folder), "CustLocation", "TransactionAmountINR", [0.25, 0.5, 0.75], ["q1", "median", "q3"]
    )


def approx_iqr_filter(spark, folder):
    """The amount interquartile filter with sketch quartiles."""
    return approx.approx_iqr_filter(materialize(_clean(spark, folder)), "TransactionAmountINR")


def approx_top_locations(spark, folder):
    """Locations holding at least one percent of cleaned transactions."""
    return approx.heavy_hitters(materialize(_clean(spark, folder)), "CustLocation", 0.01)


def sample_transactions_by_location(spark, folder, seed: int = 42):
    """A one-percent sample of cleaned transactions in every location."""
    return approx.bernoulli_sample(_clean(spark, folder), 0.01, seed)


# --- profiles -----------------------------------------------------------------------------------


def profile_schema(spark, folder):
    """Stored type and non-null count of each landing column."""
    return profiling.profile_schema(_landing(spark, folder))


def profile_categorical(spark, folder):
    """Count, distinct count, top value and its frequency of each raw text column."""
    from ledgerline.sources.landing import normalize_landing

    return profiling.profile_categorical(normalize_landing(_landing(spark, folder)), RAW_FIELDS)


def profile_numeric(spark, folder):
    """Summary statistics of the numeric columns after cleaning."""
    cols = ["CustAccountBalance", "TransactionTime", "TransactionAmountINR", "Age"]
    return profiling.profile_numeric(materialize(_clean(spark, folder)), cols)


def null_counts(spark, folder):
    """Missing values per raw column, with and without null tokens."""
    return profiling.null_counts(_landing(spark, folder), RAW_FIELDS)


def value_counts(spark, folder):
    """Frequencies of gender and transaction date as delivered."""
    from ledgerline.sources.landing import normalize_landing

    return profiling.value_counts(normalize_landing(_landing(spark, folder)), ["CustGender", "TransactionDate"])


def infer_column_types(spark, folder):
    """Reader-style inferred type of each raw column."""
    from ledgerline.sources.landing import normalize_landing

    return profiling.infer_types(normalize_landing(_landing(spark, folder)), RAW_FIELDS)


def duplicate_count(spark, folder):
    """Whole-row repeats in the raw feed (null tokens as null) and in staging."""
    from ledgerline.sources.landing import normalize_landing

    landing = normalize_landing(_landing(spark, folder)).select(*RAW_FIELDS)
    staging = read_table(spark, folder, "txn_staging").select(*CLEAN_COLUMNS)
    return _duplicate_count(landing, "txn_landing").unionByName(_duplicate_count(staging, "txn_staging"))


def head_rows(spark, folder):
    """The first five landing lines by arrival."""
    return audits.head_rows(_landing(spark, folder))


def customer_lookup(spark, folder, customer_id: str = "C1000042"):
    """Every landing line of one customer."""
    return audits.customer_lookup(_landing(spark, folder), customer_id)


def duplicate_transaction_ids(spark, folder):
    """Transaction ids delivered with conflicting contents."""
    return audits.duplicate_transaction_ids(_landing(spark, folder))


# --- star and pipelines -------------------------------------------------------------------------


def dim_time_build(spark, folder):
    """The calendar table over the reporting fact's dates."""
    return history_star(spark, folder).time


def dim_customer_latest_build(spark, folder):
    """Customer table from each customer's latest surviving transaction."""
    return dim_customer_latest(curated_survivors(spark, folder).survivors)


def dedupe_by_key(spark, folder):
    """First customer projection row per customer under the latest-first order."""
    return dim_customer_latest(curated_survivors(spark, folder).survivors).select(*CUSTOMER_COLUMNS)


def dim_transaction_build(spark, folder):
    """The fact projection of all cleaned rows, amount renamed."""
    return dim_transaction(_clean(spark, folder))


def curated_etl(spark, folder, strict: bool = False):
    """The curated job: writes staging and the three star tables, returns the latest row per customer.

    With ``strict``, unreadable balances, amounts and birth dates stop it before anything is written. The
    number of rows appended to staging is logged."""
    wh = scratch_warehouse(spark, "curated")
    done = pipelines.run_curated(_landing(spark, folder), wh, strict)
    logger.info("%d rows appended to staging", done["rows_appended"])
    return wh.read(spark, "staging")


def curated_etl_keep_history(spark, folder):
    """The reporting star: writes the three tables and returns the fact."""
    wh = scratch_warehouse(spark, "history")
    pipelines.load_star(history_star(spark, folder), wh)
    return wh.read(spark, "transaction")


def basic_etl(spark, folder):
    """The lighter profile: writes the three tables and returns the per-transaction customer table."""
    wh = scratch_warehouse(spark, "basic")
    pipelines.load_star(pipelines.basic_tables(_landing(spark, folder), stage=True), wh)
    return wh.read(spark, "customer")


def lake_etl(spark, folder, sources=None, csv_root=None, database=None):
    """The job-graph profile: three tables as Snappy CSV and in the catalog; returns the cleaned rows.

    ``sources`` is a list of folders of headed CSV files, read recursively; without it, the landing lines
    in ``folder`` are the source. ``csv_root`` gets a folder for each table, and the catalog database
    ``database`` each table's new rows; without them both lie in a fresh working folder.
    """
    wh = scratch_warehouse(spark, "lake")
    catalog = CatalogWarehouse(database) if database else CatalogWarehouse(f"lake_{os.path.basename(wh.root).replace('-', '_')}", wh.path("catalog"))
    raw = read_raw_csv(spark, sources, null_tokens=False, with_source=False) if sources else _landing(spark, folder).select(*RAW_FIELDS)
    return pipelines.run_lake(raw, csv_root or wh.path("csv"), catalog)["cleaned"]


def mean_amount_by_age(spark, folder):
    """Mean amount and transactions per age over the lighter profile's cleaned transactions."""
    rows = cleaning.clean_landing(_landing(spark, folder), rules=cleaning.BASIC)
    return rows.groupBy("Age").agg(
        F.avg("TransactionAmountINR").alias("avg_amount"), F.count(F.lit(1)).alias("transactions")
    ).orderBy("Age")


# --- reports ------------------------------------------------------------------------------------


def _report(name):
    def run(spark, folder):
        s = history_star(spark, folder)
        return reports.all_reports(s.customer, s.fact, s.time)[name]

    run.__name__ = name
    run.__doc__ = f"The {name.replace('_', ' ')} over the reporting star."
    return run


report_age_groups = _report("report_age_groups")
report_gender_quarter = _report("report_gender_quarter")
report_location_hour = _report("report_location_hour")
report_balance_segments = _report("report_balance_segments")
report_top_locations = _report("report_top_locations")
report_time_of_day = _report("report_time_of_day")
report_frequency = _report("report_frequency")
report_quarterly_growth = _report("report_quarterly_growth")


def report_time_of_day_literal(spark, folder):
    """The time-of-day report with the original HHMMSS bounds (everything is Night)."""
    s = history_star(spark, folder)
    return reports.report_time_of_day(s.customer, s.fact, literal=True)


def report_suite(spark, folder):
    """Builds the star once, writes it and all eight reports as tables; returns rows per table."""
    wh = scratch_warehouse(spark, "reports")
    star = history_star(spark, folder)
    pipelines.load_star(star, wh)
    customer, fact, time = wh.read(spark, "customer"), wh.read(spark, "transaction"), wh.read(spark, "time")
    todo = reports.all_reports(customer, fact, time)
    written = run_writes({name: (lambda n=name, d=df: wh.replace(n, d)) for name, df in todo.items()})
    return spark.createDataFrame(sorted(written.items()), "report string, rows bigint")


def customer_360(spark, folder):
    """One row per customer with bands and lifetime activity."""
    s = history_star(spark, folder)
    return analytics.customer_360(s.customer, s.fact)


def age_balance_matrix(spark, folder):
    """Customers and spend per (age group, balance band)."""
    return analytics.age_balance_matrix(customer_360(spark, folder))


def location_month_ranking(spark, folder):
    """Every location ranked by spend within each month of each year."""
    s = history_star(spark, folder)
    return analytics.location_month_ranking(s.customer, s.fact, s.time)


def hour_profile_by_age_group(spark, folder):
    """Hour-of-day distribution of transactions within each age group."""
    s = history_star(spark, folder)
    return analytics.hour_profile_by_age_group(s.customer, s.fact)


def quarterly_growth_by_location(spark, folder):
    """Quarter-over-quarter growth per location."""
    s = history_star(spark, folder)
    return analytics.quarterly_growth_by(s.customer, s.fact, s.time, "CustLocation")


def quarterly_growth_by_gender(spark, folder):
    """Quarter-over-quarter growth per gender."""
    s = history_star(spark, folder)
    return analytics.quarterly_growth_by(s.customer, s.fact, s.time, "CustGender")


def monthly_new_customers(spark, folder):
    """Customers per month of first transaction and their spend in that month."""
    return analytics.monthly_new_customers(history_star(spark, folder).fact)


def daily_activity(spark, folder):
    """Daily totals keyed by the calendar table's date key."""
    s = history_star(spark, folder)
    return analytics.daily_activity(s.fact, s.time)


def customer_segments_kmeans(spark, folder):
    """Four behavioural segments of active customers."""
    return kmeans_segments(customer_360(spark, folder))


def balance_band_migration(spark, folder):
    """Balance band in the previous customer table against the newly built one."""
    prev = read_table(spark, folder, "customer_dim_prev")
    return analytics.balance_band_migration(prev, dim_customer_latest_build(spark, folder))


def customer_dim_upsert(spark, folder):
    """Merged customer table (new rows over the previous table), written in place of the old one."""
    wh = scratch_warehouse(spark, "customers")
    wh.replace("customer", read_table(spark, folder, "customer_dim_prev"))
    wh.replace("customer", loads.upsert_customers(wh.read(spark, "customer"), dim_customer_latest_build(spark, folder)))
    return wh.read(spark, "customer")


def spend_cube(spark, folder):
    """Spending with all subtotals over time, gender, age group and location."""
    s = history_star(spark, folder)
    return cube.spend_cube(s.customer, s.fact)


def customer_rfm(spark, folder):
    """Recency, frequency and monetary scores of every customer."""
    return customer_scores.customer_rfm(history_star(spark, folder).fact)


def customer_churn_scores(spark, folder):
    """Each customer's chance of falling inactive in the latest quarter, told from earlier ones."""
    return customer_scores.customer_churn_scores(history_star(spark, folder).fact)


def customer_dim_history(spark, folder):
    """The customer table with dated versions, written as a table of the star."""
    wh = scratch_warehouse(spark, "customer-history")
    survivors = pipelines.curated_survivors(_landing(spark, folder), with_arrival=True).survivors
    wh.replace("customer_history", history.customer_history(survivors))
    return wh.read(spark, "customer_history")


def transaction_velocity(spark, folder):
    """Transactions and money of the same customer in the 24 hours up to each transaction."""
    feed = cleaning.clean_landing(_landing(spark, folder), with_arrival=True)
    return velocity.transaction_velocity(loads.latest_feed_versions(feed))


# --- staging and loads --------------------------------------------------------------------------


def _staging(spark, folder):
    return read_table(spark, folder, "txn_staging").select(*CLEAN_COLUMNS)


def _curated_rows(spark, folder):
    return latest_per_customer(curated_survivors(spark, folder).survivors).select(*CLEAN_COLUMNS)


def _working_staging(spark, folder, label):
    """A working copy of the staging table that the load may change."""
    wh = scratch_warehouse(spark, label)
    wh.replace("staging", _staging(spark, folder))
    return wh


def staging_append(spark, folder):
    """Appends the curated rows to staging (a working copy) and reports rows appended and after."""
    wh = _working_staging(spark, folder, "staging-append")
    appended = loads.append_to_staging(_curated_rows(spark, folder), wh)
    after = wh.read(spark, "staging").count()
    return spark.createDataFrame([(appended, after)], "rows_appended bigint, rows_after bigint")


def staging_append_new_only(spark, folder):
    """Appends only curated rows whose TransactionID is not staged; returns the rows appended."""
    wh = _working_staging(spark, folder, "staging-new")
    staged = wh.read(spark, "staging")
    fresh = materialize(loads.new_only(_curated_rows(spark, folder), staged))
    loads.append_to_staging(fresh, wh)
    return fresh


def staging_dedupe(spark, folder):
    """Staging without whole-row repeats, written in place of the old table."""
    wh = _working_staging(spark, folder, "staging-dedupe")
    wh.replace("staging", loads.staging_distinct(wh.read(spark, "staging")))
    return wh.read(spark, "staging")


def fact_upsert_latest(spark, folder):
    """Staging after merging the cleaned feed by TransactionID (latest arrival wins)."""
    feed = cleaning.clean_landing(_landing(spark, folder), with_arrival=True)
    wh = _working_staging(spark, folder, "fact-upsert")
    wh.replace("staging", loads.upsert_transactions(wh.read(spark, "staging"), feed))
    return wh.read(spark, "staging")


def staging_landing_reconcile(spark, folder):
    """Transactions in both staging and the cleaned feed, with whether their values agree."""
    return loads.reconcile(_staging(spark, folder), materialize(_clean(spark, folder)))


def staging_orphan_customers(spark, folder):
    """Staged customers missing from the customer table."""
    return loads.orphan_customers(_staging(spark, folder), read_table(spark, folder, "customer_dim_prev"))


def load_log_orphans(spark, folder):
    """Load runs whose file is no longer in landing."""
    return loads.load_log_orphans(read_table(spark, folder, "load_log"), _landing(spark, folder))


def pending_files(spark, folder):
    """Landing files still to load, with their load history."""
    return loads.pending_files(_landing(spark, folder), read_table(spark, folder, "load_log"))


def incremental_fact_load(spark, folder):
    """Loads the pending files' cleaned rows into the fact and records the runs; returns the rows loaded."""
    wh = scratch_warehouse(spark, "incremental")
    landing = _landing(spark, folder)
    log = read_table(spark, folder, "load_log")
    loads.run_incremental_load(spark, landing, log, wh)
    return wh.read(spark, "transaction_by_file").select(*loads.FACT_LOAD_COLUMNS)


def warehouse_refresh(spark, folder):
    """Brings working copies of all stored tables up to date with the pending files; returns the changes by table."""
    wh = scratch_warehouse(spark, "refresh")
    customers, log = read_table(spark, folder, "customer_dim_prev"), read_table(spark, folder, "load_log")
    refresh.create_warehouse(wh, _staging(spark, folder), customers, log)
    return refresh.refresh_warehouse(spark, _landing(spark, folder), wh)


def customer_erasure(spark, folder, customer_ids=("C1000042",)):
    """Erases customers from working copies of the stored tables; returns the rows erased from each."""
    wh = scratch_warehouse(spark, "erasure")
    tables = {
        "txn_landing": read_landing(spark, folder, parallel=False),
        "txn_staging": _staging(spark, folder),
        "customer_dim_prev": read_table(spark, folder, "customer_dim_prev"),
    }
    run_writes({name: lambda name=name, df=df: wh.replace(name, df) for name, df in tables.items()})
    return erasure.erase_customers(spark, wh, list(tables), customer_ids)
