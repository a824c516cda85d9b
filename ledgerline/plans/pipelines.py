"""The three cleaning profiles and the loads that follow them.

* curated   - full validation, three sequential interquartile rounds (balance, amount, age), then
              each customer's latest transaction; staging append plus three replaced star tables.
* keep_history - curated cleaning, but the fact keeps every surviving transaction while the
              customer table holds each customer's latest row. This is the star the reports use.
* basic     - duplicates, nulls, month-first dates and age only; the customer table has one row
              per transaction.
* lake      - day-first cleaning of all-text rows; customer, transaction and time tables written
              as Snappy CSV and appended to catalog tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.dates import LAKE, age_years, midnight_utc, repair_century, utc_date
from ledgerline.functions.nulls import empty_to_null
from ledgerline.operators.dedupe import latest_per_customer
from ledgerline.operators.quantiles import SEQUENTIAL_COLUMNS, iqr_filter_sequential
from ledgerline.plans.cleaning import BASIC, clean_landing
from ledgerline.plans.star import Star, dim_customer_latest, dim_time, dim_transaction
from ledgerline.plans.strict import require_readable
from ledgerline.schemas import CLEAN_COLUMNS, CUSTOMER_COLUMNS, RAW_FIELDS, WIDE_CUSTOMER_COLUMNS
from ledgerline.session import materialize


@dataclass
class CuratedResult:
    """Outcome of the curated cleaning: survivors of the outlier rounds and the round details."""

    survivors: DataFrame
    rounds: list = field(default_factory=list)


def curated_survivors(landing: DataFrame, with_arrival: bool = False) -> CuratedResult:
    """Validated rows after the three sequential interquartile rounds (balance, amount, age).

    ``with_arrival`` keeps each row's ``source_file`` and ``landed_at``."""
    clean = clean_landing(landing, with_arrival)
    survivors, rounds = iqr_filter_sequential(clean, SEQUENTIAL_COLUMNS)
    return CuratedResult(survivors, rounds)


def keep_history_star(survivors: DataFrame) -> Star:
    """Every surviving transaction in the fact; each customer's latest row in the customer table."""
    fact = dim_transaction(survivors)
    return Star(customer=dim_customer_latest(survivors), fact=fact, time=dim_time(fact))


def load_star(star: Star, warehouse, names=("customer", "transaction", "time")) -> dict[str, int]:
    """Replace the three star tables; returns rows written per table."""
    from ledgerline.sources.sinks import run_writes

    tables = dict(zip(names, (star.customer, star.fact, star.time)))
    return run_writes({name: (lambda n=name, d=df: warehouse.replace(n, d)) for name, df in tables.items()})


def run_curated(landing: DataFrame, warehouse, strict: bool = False, staging_name: str = "staging") -> dict:
    """The full curated job: clean, remove outliers, keep latest rows, append staging, replace the star.

    With ``strict``, a balance, amount or birth date that can't be read stops the job before anything is
    written. Staging keeps the raw amount column name. Empty results still write empty tables with the
    proper schemas. Returns the rows appended to staging and the rows written per star table.
    """
    if strict:
        require_readable(landing)
    latest = materialize(latest_per_customer(curated_survivors(landing).survivors).select(*CLEAN_COLUMNS))
    appended = warehouse.append(staging_name, latest, batch_size=1000)
    star = Star(latest.select(*CUSTOMER_COLUMNS), dim_transaction(latest), dim_time(latest))
    return {"rows_appended": appended, "written": load_star(star, warehouse)}


def basic_tables(landing: DataFrame, stage: bool = False) -> Star:
    """The lighter profile's star: customer rows per transaction (with birth date), fact and time.

    With ``stage`` the cleaned rows are staged once, so loading the three tables cleans once.
    """
    rows = clean_landing(landing, rules=BASIC)
    if stage:
        rows = materialize(rows)
    fact = dim_transaction(rows)
    return Star(customer=rows.select(*WIDE_CUSTOMER_COLUMNS), fact=fact, time=dim_time(fact))


# --- lake profile -------------------------------------------------------------------------------

LAKE_COLUMNS = [
    "TransactionID",
    "CustomerID",
    "CustomerDOB",
    "CustGender",
    "CustLocation",
    "CustAccountBalance",
    "TransactionDate",
    "TransactionTime",
    "TransactionAmount",
    "Age",
]


def lake_clean(raw_text: DataFrame) -> DataFrame:
    """Day-first cleaning of all-text rows; money, time and gender stay text.

    Only empty fields are missing. Dates are read day-first, then month-first, then ISO; a birth
    date strictly after the transaction date moves back a century; ages 18-100 are kept; then
    repeats (on all columns, dates as parsed) and rows with any missing field are dropped. Dates
    come out as timestamps at 00:00 UTC.
    """
    df = raw_text.select(*[empty_to_null(c).alias(c) for c in RAW_FIELDS])
    # The dates are parsed inside a generator: the optimizer cannot copy a generator's output
    # into later filters, so each date is parsed once per row however often it is tested.
    parsed = df.select(
        "*",
        F.inline(
            F.array(
                F.struct(
                    LAKE.parse(F.col("TransactionDate")).alias("_txn"),
                    LAKE.parse(F.col("CustomerDOB")).alias("_dob_read"),
                )
            )
        ),
    )
    parsed = parsed.withColumn("_dob", repair_century("_dob_read", "_txn", inclusive=False)).withColumn(
        "_age", age_years("_txn", "_dob")
    )
    no_missing = F.lit(True)
    for c in ("TransactionID", "CustomerID", "CustGender", "CustLocation", "CustAccountBalance",
              "TransactionTime", "TransactionAmountINR"):
        no_missing = no_missing & F.col(c).isNotNull()
    kept = parsed.where(
        F.col("_txn").isNotNull() & F.col("_dob").isNotNull() & F.col("_age").between(18, 100) & no_missing
    )
    # Every check is a function of the de-duplicated columns, so filtering first is equivalent and
    # shrinks the shuffle of the de-duplication.
    out = kept.select(
        "TransactionID",
        "CustomerID",
        F.col("_dob").alias("_dob"),
        "CustGender",
        "CustLocation",
        "CustAccountBalance",
        F.col("_txn").alias("_txn"),
        "TransactionTime",
        F.col("TransactionAmountINR").alias("TransactionAmount"),
        F.col("_age").alias("Age"),
    ).distinct()
    return out.select(
        "TransactionID",
        "CustomerID",
        midnight_utc("_dob").alias("CustomerDOB"),
        "CustGender",
        "CustLocation",
        "CustAccountBalance",
        midnight_utc("_txn").alias("TransactionDate"),
        "TransactionTime",
        "TransactionAmount",
        "Age",
    )


def lake_tables(cleaned: DataFrame) -> Star:
    customer = cleaned.select(*WIDE_CUSTOMER_COLUMNS)
    fact = cleaned.select("TransactionID", "CustomerID", "TransactionDate", "TransactionTime", "TransactionAmount", "Age")
    time = dim_time(cleaned.select(utc_date("TransactionDate").alias("_d")), "_d")
    time = time.withColumn("Date", midnight_utc("Date"))
    return Star(customer=customer, fact=fact, time=time)


def run_lake(raw_text: DataFrame, csv_root: str, catalog) -> dict:
    """Clean, then write each table as Snappy CSV (one folder per table) and append it to the catalog."""
    from ledgerline.sources.sinks import run_writes, write_csv_snappy

    cleaned = materialize(lake_clean(raw_text))
    star = lake_tables(cleaned)
    writes = {}
    for name, df in star.tables().items():
        writes[f"csv:{name}"] = lambda n=name, d=df: write_csv_snappy(d, f"{csv_root.rstrip('/')}/{n}")
        writes[f"catalog:{name}"] = lambda n=name, d=df: catalog.append(n, d)
    if hasattr(catalog, "ensure"):
        catalog.ensure(raw_text.sparkSession)
    out = run_writes(writes)
    out["cleaned"] = cleaned
    return out


__all__ = [
    "CuratedResult",
    "LAKE_COLUMNS",
    "basic_tables",
    "curated_survivors",
    "keep_history_star",
    "lake_clean",
    "lake_tables",
    "load_star",
    "run_curated",
    "run_lake",
]
