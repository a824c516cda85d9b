"""Strict reading: values that must stop a load instead of silently costing a row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.plans.cleaning import ALLOWED_GENDERS, with_typed_columns
from ledgerline.schemas import RAW_FIELDS
from ledgerline.sources.landing import normalize_landing

# The checked fields and their typed values.
CHECKED = {"CustAccountBalance": "_bal", "TransactionAmountINR": "_amt", "CustomerDOB": "_dob_read"}
NAMED = 20


class UnreadableValues(ValueError):
    """The feed holds values that are no numbers or dates. ``values`` lists the commonest ones."""

    def __init__(self, values: list[tuple[str, str, int]]):
        self.values = values
        named = "; ".join(f"{column} {value[:100]!r} in {lines} line(s)" for column, value, lines in values)
        super().__init__(f"the load was stopped by unreadable values: {named}")


def unreadable_values(landing: DataFrame) -> DataFrame:
    """Each delivered balance, amount or birth date that can't be read, and how often it occurs.

    Columns column_name, value (exactly as delivered), lines and first_landed_at. Missing values are no
    fault. Birth dates count only on complete lines with an allowed gender, since the cleaning drops the
    others before it reads dates. Without rows here, the cleaning loses none to such values.
    """
    typed = with_typed_columns(normalize_landing(landing))
    dated = F.col("CustGender").isin(*ALLOWED_GENDERS)
    for c in RAW_FIELDS:
        dated = dated & F.col(c).isNotNull()
    found = []
    for column, value in CHECKED.items():
        bad = F.col(column).isNotNull() & F.col(value).isNull()
        bad = bad & dated if column == "CustomerDOB" else bad
        found.append(F.when(bad, F.struct(F.lit(column).alias("column_name"), F.col(column).alias("value"))))
    bad_values = typed.select(F.explode(F.array_compact(F.array(*found))).alias("bad"), "landed_at")
    return bad_values.groupBy("bad.column_name", "bad.value").agg(
        F.count(F.lit(1)).alias("lines"), F.min("landed_at").alias("first_landed_at")
    )


def require_readable(landing: DataFrame) -> None:
    """Raise ``UnreadableValues`` if the feed holds any, naming the commonest."""
    worst = unreadable_values(landing).orderBy(F.desc("lines"), "column_name", "value").limit(NAMED).collect()
    if worst:
        raise UnreadableValues([(r["column_name"], r["value"], r["lines"]) for r in worst])
