"""Money aggregation that does not depend on addition order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Summing doubles gives results that vary with partitioning; summing decimals is exact. Scale 6
# keeps sub-cent inputs exact, precision 38 leaves room for totals far beyond any real ledger.
_EXACT = DecimalType(38, 6)


def money_sum(c) -> Column:
    """Sum of a money column, exact, rounded to the cent, returned as double. Null if all are null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(F.sum(c.cast(_EXACT)), 2).cast("double")
