"""Validation and cleaning of landing lines (the fullest profile, before outlier removal).

Checks, in order, each applied to the nine raw fields with null tokens read as null:

1. duplicate - the line repeats another on all nine fields; the earliest arrival passes
2. missing   - some field is null
3. gender    - CustGender is not exactly ``M`` or ``F``
4. number    - balance or amount is not a plain decimal, or the time is not an integer
5. date      - TransactionDate is not a valid ``d/m/yy`` date, or the birth date is unreadable
               month-first and day-first (two- or four-digit years)
6. age       - after moving future birth dates back a century, the year difference is not 18..100

Checks 2-6 are functions of the nine fields alone, so every copy of a line gets the same verdict.
``clean_landing`` therefore filters first and removes repeats last, which keeps the one shuffle it
needs (on the nine fields) as small as possible. ``classify_landing`` gives every line its first
failed check, for quarantine and quality reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import (
    DOB_CURATED,
    MONTH_FIRST,
    TXN_DATE_CURATED,
    DatePolicy,
    age_years,
    repair_century,
)
from ledgerline.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from ledgerline.schemas import RAW_FIELDS
from ledgerline.sources.landing import normalize_landing

# Helper columns holding the typed values of a line (see ``with_typed_columns``).
TYPED_HELPERS = ("_bal", "_amt", "_time", "_txn", "_dob", "_age")
REASONS = ("duplicate", "missing", "gender", "number", "date", "age")
ALLOWED_GENDERS = ("M", "F")
MIN_AGE, MAX_AGE = 18, 100


@dataclass(frozen=True)
class CleaningRules:
    """What a cleaning profile accepts: date readings, century rule and allowed genders."""

    dob_policy: DatePolicy = DOB_CURATED
    txn_policy: DatePolicy = TXN_DATE_CURATED
    inclusive_repair: bool = True
    genders: tuple | None = ALLOWED_GENDERS


# The fullest profile: transaction dates strictly d/m/yy, birth dates month-first then day-first.
CURATED = CleaningRules()
# The lighter profile: both dates month-first then day-first, and no gender filter.
BASIC = CleaningRules(dob_policy=MONTH_FIRST, txn_policy=MONTH_FIRST, genders=None)


def with_typed_columns(df: DataFrame, rules: CleaningRules = CURATED) -> DataFrame:
    """Add typed values derived from the raw text fields (null where a value does not parse).

    ``_bal``, ``_amt``, ``_time``, ``_txn``, ``_dob_read`` (as read), ``_dob`` (after the century
    repair) and ``_age``.

    The parses run inside a generator (``inline`` of a one-element array). The optimizer cannot
    copy a generator's output into the filters above it, so every value is parsed once per row
    however many rules test it, and the rules can run before any shuffle.
    """
    parsed = F.struct(
        F.when(F.col("CustAccountBalance").rlike(DECIMAL_PATTERN), F.col("CustAccountBalance").cast("double")).alias("_bal"),
        F.when(F.col("TransactionAmountINR").rlike(DECIMAL_PATTERN), F.col("TransactionAmountINR").cast("double")).alias("_amt"),
        F.when(F.col("TransactionTime").rlike(INTEGER_PATTERN), F.col("TransactionTime").try_cast("bigint")).alias("_time"),
        rules.txn_policy.parse(F.col("TransactionDate")).alias("_txn"),
        rules.dob_policy.parse(F.col("CustomerDOB")).alias("_dob_read"),
    )
    df = df.select("*", F.inline(F.array(parsed)))
    df = df.withColumn("_dob", repair_century("_dob_read", "_txn", rules.inclusive_repair))
    return df.withColumn("_age", age_years("_txn", "_dob"))


def _with_checks(df: DataFrame, rules: CleaningRules = CURATED) -> DataFrame:
    """Adds the typed helper columns and one boolean per check (true = passes)."""
    df = with_typed_columns(df, rules)
    gender_ok = F.col("CustGender").isin(*rules.genders) if rules.genders else F.lit(True)
    any_null = F.lit(False)
    for c in RAW_FIELDS:
        any_null = any_null | F.col(c).isNull()
    return df.withColumns(
        {
            "_ok_missing": ~any_null,
            "_ok_gender": gender_ok,
            "_ok_number": F.col("_bal").isNotNull() & F.col("_amt").isNotNull() & F.col("_time").isNotNull(),
            "_ok_date": F.col("_txn").isNotNull() & F.col("_dob").isNotNull(),
            "_ok_age": F.col("_age").between(MIN_AGE, MAX_AGE),
        }
    )


def _all_checks_pass() -> Column:
    return (
        F.col("_ok_missing")
        & F.col("_ok_gender")
        & F.col("_ok_number")
        & F.col("_ok_date")
        & F.col("_ok_age")
    )


def _clean_projection(extra=()) -> list[Column]:
    return [
        F.col("TransactionID"),
        F.col("CustomerID"),
        F.col("_dob").alias("CustomerDOB"),
        F.col("CustGender"),
        F.col("CustLocation"),
        F.col("_bal").alias("CustAccountBalance"),
        F.col("_txn").alias("TransactionDate"),
        F.col("_time").alias("TransactionTime"),
        F.col("_amt").alias("TransactionAmountINR"),
        F.col("_age").alias("Age"),
        *[F.col(c) for c in extra],
    ]


def distinct_lines(
    landing: DataFrame,
    rules: CleaningRules = CURATED,
    with_arrival: bool = False,
    normalized: bool = False,
    require_dates: bool = False,
    require_age: bool = False,
) -> DataFrame:
    """One row per distinct line (nine fields) that has no missing field, an allowed gender and
    valid numbers, with its typed helper columns and the date and age checks.

    ``require_dates`` / ``require_age`` also apply those rules before the shuffle. The one
    shuffle is on the nine fields; typed values ride through it as ``first`` aggregates.
    """
    df = landing if normalized else normalize_landing(landing)
    typed = _with_checks(df, rules)
    keep = F.col("_ok_missing") & F.col("_ok_gender") & F.col("_ok_number")
    if require_dates or require_age:
        keep = keep & F.col("_ok_date")
    if require_age:
        keep = keep & F.col("_ok_age")
    pre = typed.where(keep)
    carried = ("_bal", "_amt", "_time", "_txn", "_dob_read", "_dob", "_age")
    aggs = [F.first(c).alias(c) for c in carried]
    if with_arrival:
        # Keep the earliest arrival of a repeated line (then the smallest file name).
        aggs.append(F.min(F.struct("landed_at", "source_file")).alias("_first"))
    out = pre.groupBy(*RAW_FIELDS).agg(*aggs)
    if with_arrival:
        out = out.select("*", "_first.*").drop("_first")
    return out.withColumns(
        {
            "_ok_date": F.col("_txn").isNotNull() & F.col("_dob").isNotNull(),
            "_ok_age": F.col("_age").between(MIN_AGE, MAX_AGE),
        }
    )


def clean_landing(
    landing: DataFrame,
    with_arrival: bool = False,
    normalized: bool = False,
    rules: CleaningRules = CURATED,
) -> DataFrame:
    """Typed, plausible transactions: one row per distinct accepted line.

    ``landing`` holds the nine raw text fields (plus ``source_file`` and ``landed_at`` when
    ``with_arrival`` is set, in which case each row keeps its earliest arrival). Set ``normalized``
    when null tokens are already null.

    Every check is a function of the nine fields, so all copies of a line share a verdict and
    removing repeats before or after the checks gives the same rows.
    """
    lines = distinct_lines(landing, rules, with_arrival, normalized, require_dates=True, require_age=True)
    extra = ("source_file", "landed_at") if with_arrival else ()
    return lines.select(*_clean_projection(extra))


def classify_landing(landing: DataFrame, normalized: bool = False) -> DataFrame:
    """Every landing line with ``reason``: the first check it fails, or null when accepted.

    Keeps the raw text fields as delivered plus ``source_file`` and ``landed_at``. Repeats of a line
    are ranked by arrival (``landed_at``, then ``source_file``); all but the first are duplicates.
    """
    df = landing if normalized else normalize_landing(landing)
    # Copies arriving together are ranked by their delivered text, so the pick is repeatable.
    raw = [F.col(c).asc_nulls_first() for c in df.columns if c.startswith("_raw_")]
    w = Window.partitionBy(*RAW_FIELDS).orderBy("landed_at", "source_file", *raw)
    df = _with_checks(df).withColumn("_copy", F.row_number().over(w))
    reason = (
        F.when(F.col("_copy") > 1, "duplicate")
        .when(~F.col("_ok_missing"), "missing")
        .when(~F.col("_ok_gender"), "gender")
        .when(~F.col("_ok_number"), "number")
        .when(~F.col("_ok_date"), "date")
        .when(~F.col("_ok_age"), "age")
    )
    return df.withColumn("reason", reason)


def classify_landing_lines(landing: DataFrame) -> DataFrame:
    """``classify_landing`` keeping each line's delivered text (null tokens as they arrived)."""
    tagged = landing.withColumns({f"_raw_{c}": F.col(c) for c in RAW_FIELDS})
    classified = classify_landing(tagged)
    return classified.select(
        *[F.col(f"_raw_{c}").alias(c) for c in RAW_FIELDS],
        "source_file",
        "landed_at",
        "reason",
        *TYPED_HELPERS,
    )


def quarantine(landing: DataFrame) -> DataFrame:
    """Rejected lines with their delivered fields, arrival and reason."""
    return (
        classify_landing_lines(landing)
        .where(F.col("reason").isNotNull())
        .select(*RAW_FIELDS, "source_file", "landed_at", "reason")
    )


def accepted(landing: DataFrame) -> DataFrame:
    """Accepted lines as typed rows, one per line (equals ``clean_landing``)."""
    return classify_landing(landing).where(F.col("reason").isNull()).select(*_clean_projection())


def _reason_counts(classified: DataFrame, by=()) -> DataFrame:
    """Lines per (``by``, reason): a map-side combined count, then a pivot over the few rows left."""
    per_reason = classified.groupBy(*by, "reason").agg(F.count(F.lit(1)).alias("_n"))
    return per_reason.groupBy(*by).agg(
        F.sum("_n").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("reason").isNull(), F.col("_n"))), F.lit(0)).alias("accepted"),
        *[F.coalesce(F.sum(F.when(F.col("reason") == r, F.col("_n"))), F.lit(0)).alias(r) for r in REASONS],
    )


def quality_by_file(landing: DataFrame) -> DataFrame:
    """Per source file: lines, accepted lines and the count of each rejection reason."""
    counts = _reason_counts(classify_landing(landing), ["source_file"])
    return counts.select(
        "source_file", *[F.col(c).cast("bigint").alias(c) for c in ("lines", "accepted", *REASONS)]
    )


def stage_counts(landing: DataFrame) -> DataFrame:
    """Row counts after each validation stage: raw, deduplicated, no_nulls, gender, numbers, dates, age."""
    counts = _reason_counts(classify_landing(landing))
    stages = [("raw", None), ("deduplicated", "duplicate"), ("no_nulls", "missing"), ("gender", "gender"),
              ("numbers", "number"), ("dates", "date"), ("age", "age")]
    exprs = []
    lost = F.lit(0)
    for i, (name, reason) in enumerate(stages, start=1):
        if reason is not None:
            lost = lost + F.col(reason)
        exprs.append(
            F.struct(
                F.lit(i).alias("step_no"),
                F.lit(name).alias("step"),
                (F.coalesce(F.col("lines"), F.lit(0)) - lost).cast("bigint").alias("rows"),
            )
        )
    return counts.select(F.explode(F.array(*exprs)).alias("s")).select("s.*")
