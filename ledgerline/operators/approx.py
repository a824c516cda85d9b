"""Approximate operators for very large inputs: sketches instead of exact shuffles.

Each states its error bound so callers can decide when it is good enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import fence_bounds


def approx_distinct_by(df: DataFrame, by: str, column: str, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct ``column`` values per ``by`` value.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates within 5% with a wide margin.
    Sketches merge map-side, so a group holding most rows costs no extra shuffle.
    """
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(column, rsd).alias("approx_customers"),
    )


def approx_quantiles_by(df: DataFrame, by: str, column: str, probs, names, accuracy: int = 10_000) -> DataFrame:
    """Rows and sketch quantiles per group; each estimate's rank is within rows/accuracy of p*rows."""
    q = F.percentile_approx(column, list(probs), accuracy)
    out = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return out.select(by, "rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values holding at least ``share`` of all rows, with their row counts.

    Counting per value is a map-side combined aggregate: each task sends one partial count per
    value it saw, so it costs about what a sketch would, and the counts are exact.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("approx_rows"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .where(F.col("approx_rows") >= F.lit(share) * F.col("_total"))
        .select(column, "approx_rows")
    )


def approx_iqr_filter(df: DataFrame, column: str, accuracy: int = 10_000, whisker: float = 1.5) -> DataFrame:
    """The interquartile filter with sketch quartiles (rank error at most rows/accuracy).

    The fences come from one aggregate, a single bounded row that is broadcast to the filter.
    """
    q = df.agg(F.percentile_approx(column, [0.25, 0.75], accuracy).alias("_q"))
    lower, upper = fence_bounds(F.col("_q")[0], F.col("_q")[1], whisker)
    fences = q.select(lower.alias("_lower"), upper.alias("_upper"))
    return (
        df.crossJoin(F.broadcast(fences))
        .where(F.col(column).between(F.col("_lower"), F.col("_upper")))
        .drop("_lower", "_upper")
    )


def bernoulli_sample(df: DataFrame, rate: float, seed: int, columns=None) -> DataFrame:
    """Each row independently with probability ``rate``, decided by a seeded hash of its content.

    The decision depends only on the row and the seed, not on partitioning or task order, so the
    same input and seed always give the same sample. Applied to every stratum alike, it is a
    stratified sample with equal rates.
    """
    cols = columns or df.columns
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    bucket = F.pmod(h, F.lit(1_000_000_007))
    return df.where(bucket < F.lit(int(rate * 1_000_000_007)))
