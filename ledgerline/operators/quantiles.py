"""Exact quantiles and interquartile filters that scale to skewed groups.

Groups of few values are sorted, each in one task. A group holding a third of a 100 TB table cannot
be, nor does it fit the one buffer of Spark's exact ``percentile`` aggregate. The exact quantiles of a
large group are found in three distributed passes instead:

1. per group: the row count and a bracket ``[L, U]`` around each wanted rank, read from a
   ``percentile_approx`` sketch (mergeable, so partial aggregation spreads a hot group);
2. per group: how many values lie below ``L`` and up to ``U``. A bracket that does not hold the
   wanted rank is widened to the group's minimum and maximum, so the answer never depends on the
   sketch's accuracy - only the cost does;
3. the few values inside each bracket, counted per distinct value and ranked with a running sum,
   give the exact order statistics.

Quantiles use linear interpolation at position ``p * (n - 1)`` of the sorted values, as pandas and
NumPy do by default.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize, materialize_observed

DEFAULT_ACCURACY = 20_000
PARTS = 16
_ALL = "__all__"


def _bracket_probs(probs, accuracy):
    margin = 3.0 / accuracy
    out = []
    for p in probs:
        out.append(max(0.0, p - margin))
        out.append(min(1.0, p + margin))
    return out


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs,
    by=(),
    names=None,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``by`` (or overall).

    Returns one row per group that has a non-null value: the ``by`` columns, ``n`` (the count of
    non-null values) and one double column per probability, named by ``names`` (default
    ``q0, q1, ...``). Groups with a null key are left out. Groups of more than ``accuracy`` values
    are found first, and their brackets checkpointed, in a few eager jobs; the result itself is lazy.
    """
    probs = [float(p) for p in probs]
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    by = list(by)
    keys = by or [_ALL]
    vals = df.select(*by, F.col(value).cast("double").alias("_v"))
    if not by:
        vals = vals.withColumn(_ALL, F.lit(0))
    vals = vals.where(F.col("_v").isNotNull() & ~F.isnan("_v")).dropna(subset=keys)

    large = materialize(vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > accuracy).select(*keys))
    if large.isEmpty():
        found = _quantiles_by_sorting(vals, keys, probs)
    else:
        found = _quantiles_by_sorting(vals.join(large, keys, "left_anti"), keys, probs).unionByName(
            _quantiles_in_brackets(vals, large, keys, probs, accuracy)
        )
    result_cols = [*by, F.col("_n").alias("n")]
    for i, name in enumerate(names):
        lo, hi = F.col(f"_s{i}._vlo"), F.col(f"_s{i}._vhi")
        result_cols.append(F.when(lo == hi, lo).otherwise(lo + (hi - lo) * F.col(f"_f{i}")).alias(name))
    return found.select(*result_cols)


def _quantiles_by_sorting(vals: DataFrame, keys, probs) -> DataFrame:
    """Per group, ``_n`` and for each probability the values around its position (``_s0``, ...) and
    how far it lies between them (``_f0``, ...)."""
    group = Window.partitionBy(*keys)
    ranked = vals.withColumns({"_rank": F.row_number().over(group.orderBy("_v")) - 1, "_n": F.count(F.lit(1)).over(group)})
    picks = []
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        picks.append(
            F.struct(
                F.max(F.when(F.col("_rank") == F.floor(pos), F.col("_v"))).alias("_vlo"),
                F.max(F.when(F.col("_rank") == F.ceil(pos), F.col("_v"))).alias("_vhi"),
            ).alias(f"_s{i}")
        )
        picks.append(F.max(pos - F.floor(pos)).alias(f"_f{i}"))
    return ranked.groupBy(*keys, "_n").agg(*picks)


def _quantiles_in_brackets(vals: DataFrame, large: DataFrame, keys, probs, accuracy: int) -> DataFrame:
    """``_quantiles_by_sorting`` for the groups in ``large``, in passes that no group's size slows down."""
    k = len(probs)
    approx = _bracket_probs(probs, accuracy)
    stats = vals.join(large, keys, "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
        F.percentile_approx("_v", approx, accuracy).alias("_ap"),
    )
    cols = [*keys, "_n", "_min", "_max"]
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("_n") - 1)
        cols += [
            F.col("_ap")[2 * i].alias(f"_L{i}"),
            F.col("_ap")[2 * i + 1].alias(f"_U{i}"),
            F.floor(pos).cast("bigint").alias(f"_lo{i}"),
            F.ceil(pos).cast("bigint").alias(f"_hi{i}"),
            (pos - F.floor(pos)).alias(f"_f{i}"),
        ]
    stats = materialize(stats.select(*cols))
    # A group's values meet its brackets in PARTS places, so that a hot group is no single task.
    dealt = vals.withColumn("_part", F.spark_partition_id() % PARTS)

    def beside(st):
        return dealt.join(st.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))), [*keys, "_part"])

    def rank_counts(st):
        joined = beside(st)
        aggs, names = [], []
        for i in range(k):
            aggs.append(F.sum(F.when(F.col("_v") < F.col(f"_L{i}"), 1).otherwise(0)).alias(f"_below{i}"))
            aggs.append(F.sum(F.when(F.col("_v") <= F.col(f"_U{i}"), 1).otherwise(0)).alias(f"_le{i}"))
            names += [f"_below{i}", f"_le{i}"]
        parts = joined.groupBy(*keys, "_part").agg(*aggs)
        return st.join(parts.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in names]), keys)

    def holds(i):
        return (F.col(f"_below{i}") <= F.col(f"_lo{i}")) & (F.col(f"_hi{i}") < F.col(f"_le{i}"))

    all_hold = F.lit(True)
    for i in range(k):
        all_hold = all_hold & holds(i)
    checked, seen = materialize_observed(rank_counts(stats), missed=F.count_if(~all_hold))
    if int(seen["missed"] or 0) > 0:
        # Rare: a sketch bracket missed its rank. Widen those brackets to the whole group.
        widened = checked.select(
            *keys,
            "_n",
            "_min",
            "_max",
            *[
                c
                for i in range(k)
                for c in (
                    F.when(holds(i), F.col(f"_L{i}")).otherwise(F.col("_min")).alias(f"_L{i}"),
                    F.when(holds(i), F.col(f"_U{i}")).otherwise(F.col("_max")).alias(f"_U{i}"),
                    F.col(f"_lo{i}"),
                    F.col(f"_hi{i}"),
                    F.col(f"_f{i}"),
                )
            ],
        )
        checked = materialize(rank_counts(widened))

    # Values inside each bracket, one row per (group, bracket, distinct value).
    inside_of = F.array(
        *[
            F.when((F.col("_v") >= F.col(f"_L{i}")) & (F.col("_v") <= F.col(f"_U{i}")), F.lit(i))
            for i in range(k)
        ]
    )
    inside = (
        beside(checked.select(*keys, *[c for i in range(k) for c in (f"_L{i}", f"_U{i}")]))
        .select(*keys, "_v", F.explode(inside_of).alias("_i"))
        .where(F.col("_i").isNotNull())
        .groupBy(*keys, "_i", "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    need = checked.select(
        *keys,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_i"),
                        (F.col(f"_lo{i}") - F.col(f"_below{i}")).alias("_rlo"),
                        (F.col(f"_hi{i}") - F.col(f"_below{i}")).alias("_rhi"),
                    )
                    for i in range(k)
                ]
            )
        ).alias("_t"),
    ).select(*keys, "_t.*")
    w = Window.partitionBy(*keys, "_i").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        inside.join(need, [*keys, "_i"])
        .withColumn("_cum", F.sum("_c").over(w))
        .withColumn("_before", F.col("_cum") - F.col("_c"))
    )
    picked = ranked.groupBy(*keys, "_i").agg(
        F.max(F.when((F.col("_before") <= F.col("_rlo")) & (F.col("_rlo") < F.col("_cum")), F.col("_v"))).alias("_vlo"),
        F.max(F.when((F.col("_before") <= F.col("_rhi")) & (F.col("_rhi") < F.col("_cum")), F.col("_v"))).alias("_vhi"),
    )
    wide = picked.groupBy(*keys).agg(
        *[
            F.max(F.when(F.col("_i") == i, F.struct("_vlo", "_vhi"))).alias(f"_s{i}")
            for i in range(k)
        ]
    )
    return checked.select(*keys, "_n", *[f"_f{i}" for i in range(k)]).join(wide, keys)


def global_quantiles(df: DataFrame, value: str, probs, accuracy: int = DEFAULT_ACCURACY):
    """Exact interpolated quantiles over all rows, as Python numbers: ``(n, [q, ...])``.

    Two passes: one aggregate gives the count and sketch brackets; a second counts the rows
    below each bracket and ranks the values inside it in the same job. The brackets travel to
    the executors as literals, so no join or staging is needed, and only a few values per
    bracket come back. A bracket that misses its rank is widened to the whole range and the
    second pass repeated. ``q`` is None for every probability when there are no values.
    """
    probs = [float(p) for p in probs]
    v = F.col(value).cast("double")
    vals = df.select(v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    approx = _bracket_probs(probs, accuracy)
    first = vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.min("_v").alias("lo"),
        F.max("_v").alias("hi"),
        F.percentile_approx("_v", approx, accuracy).alias("ap"),
    ).collect()[0]
    n = first["n"]
    if n == 0:
        return 0, [None] * len(probs)
    ranks = []
    for p in probs:
        pos = p * (n - 1)
        ranks.append((math.floor(pos), math.ceil(pos), pos - math.floor(pos)))
    brackets = [[first["ap"][2 * i], first["ap"][2 * i + 1]] for i in range(len(probs))]
    picked = _pick_in_brackets(vals, brackets, ranks)
    missing = [i for i, (lo_v, hi_v) in picked.items() if lo_v is None or hi_v is None]
    if missing:
        # Rare: a sketch bracket missed its rank. Widen those brackets to the whole range.
        for i in missing:
            brackets[i] = [first["lo"], first["hi"]]
        picked = _pick_in_brackets(vals, brackets, ranks)
    out = []
    for i, (_, _, frac) in enumerate(ranks):
        lo_v, hi_v = picked[i]
        out.append(lo_v if lo_v == hi_v else lo_v + (hi_v - lo_v) * frac)
    return n, out


def part_bounds(df: DataFrame, value: str, parts: int, accuracy: int = DEFAULT_ACCURACY) -> list[float]:
    """The values that cut the sorted rows into equal parts: those at rank k * n / parts, rounded up.

    Exact, with ranks from 1 and no interpolation; found like ``global_quantiles``. Without rows the
    list is empty.
    """
    vals = df.select(F.col(value).cast("double").alias("_v")).where("_v is not null")
    shares = [k / parts for k in range(1, parts)]
    found = vals.agg(F.count(F.lit(1)), F.min("_v"), F.max("_v"), F.percentile_approx("_v", _bracket_probs(shares, accuracy), accuracy))
    n, low, high, near = found.first()
    if not n:
        return []
    ranks = [(-(-k * n // parts) - 1,) * 2 + (0.0,) for k in range(1, parts)]
    picked = _pick_in_brackets(vals, [near[2 * i : 2 * i + 2] for i in range(len(ranks))], ranks)
    missed = [i for i, (bound, _) in picked.items() if bound is None]
    again = _pick_in_brackets(vals, [[low, high]] * len(missed), [ranks[i] for i in missed]) if missed else {}
    return [again[missed.index(i)][0] if i in missed else picked[i][0] for i in range(len(ranks))]


def _pick_in_brackets(vals: DataFrame, brackets, ranks) -> dict:
    """One pass: for each bracket, the values at the wanted 0-based ranks (None if outside it).

    Every row below a bracket adds to one count (a single row per bracket after map-side
    combining); rows inside are counted per distinct value. Ordered by (below first, value), a
    running sum gives each inside value's rank range directly.
    """
    items = []
    for i, (lo_v, hi_v) in enumerate(brackets):
        below = F.col("_v") < F.lit(lo_v)
        inside = F.col("_v").between(F.lit(lo_v), F.lit(hi_v))
        items.append(
            F.when(below, F.struct(F.lit(i).alias("_i"), F.lit(0).alias("_k"), F.lit(None).cast("double").alias("_x")))
            .when(inside, F.struct(F.lit(i).alias("_i"), F.lit(1).alias("_k"), F.col("_v").alias("_x")))
        )
    w = Window.partitionBy("_i").orderBy("_k", "_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (
        vals.select(F.explode(F.array(*items)).alias("_t"))
        .where(F.col("_t").isNotNull())
        .select("_t.*")
        .groupBy("_i", "_k", "_x")
        .agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_cum", F.sum("_c").over(w))
    )
    lo_rank = F.element_at(F.array(*[F.lit(lo) for lo, _, _ in ranks]), F.col("_i") + 1)
    hi_rank = F.element_at(F.array(*[F.lit(hi) for _, hi, _ in ranks]), F.col("_i") + 1)
    before = F.col("_cum") - F.col("_c")
    is_value = F.col("_k") == 1
    rows = counted.groupBy("_i").agg(
        F.max(F.when(is_value & (before <= lo_rank) & (lo_rank < F.col("_cum")), F.col("_x"))).alias("lo"),
        F.max(F.when(is_value & (before <= hi_rank) & (hi_rank < F.col("_cum")), F.col("_x"))).alias("hi"),
    ).collect()
    picked = {i: (None, None) for i in range(len(brackets))}
    for r in rows:
        picked[r["_i"]] = (r["lo"], r["hi"])
    return picked


def fence_bounds(q1, q3, whisker: float = 1.5):
    iqr = q3 - q1
    return q1 - whisker * iqr, q3 + whisker * iqr


def iqr_fences(df: DataFrame, column: str, by=(), whisker: float = 1.5) -> DataFrame:
    """Per group (or overall): n, q1, q3 and the fences q1 - 1.5 IQR and q3 + 1.5 IQR."""
    q = exact_quantiles(df, column, [0.25, 0.75], by=by, names=["q1", "q3"])
    lower, upper = fence_bounds(F.col("q1"), F.col("q3"), whisker)
    return q.select(*by, "n", "q1", "q3", lower.alias("lower"), upper.alias("upper"))


def global_fences(df: DataFrame, column: str, whisker: float = 1.5):
    """The overall fences as Python numbers: (n, q1, q3, lower, upper); q values None if empty.

    The result is one row, so taking it to the driver is bounded.
    """
    n, (q1, q3) = global_quantiles(df, column, [0.25, 0.75])
    if n == 0:
        return 0, None, None, None, None
    lower, upper = fence_bounds(q1, q3, whisker)
    return n, q1, q3, lower, upper


def iqr_filter(df: DataFrame, column: str = "TransactionAmountINR", whisker: float = 1.5) -> DataFrame:
    """Rows whose ``column`` lies within the overall interquartile fences, bounds included.

    Not idempotent: the survivors have fences of their own.
    """
    _, _, _, lower, upper = global_fences(df, column, whisker)
    if lower is None:
        return df.where(F.lit(False))
    return df.where(F.col(column).between(F.lit(lower), F.lit(upper)))


SEQUENTIAL_COLUMNS = ("CustAccountBalance", "TransactionAmountINR", "Age")


def iqr_filter_sequential(df: DataFrame, columns=SEQUENTIAL_COLUMNS, whisker: float = 1.5):
    """Apply ``iqr_filter`` column by column, each round on the previous round's survivors.

    Returns ``(survivors, rounds)`` where ``rounds`` lists one dict per round with rows_in, q1, q3,
    lower, upper and rows_out. The input is checkpointed once; each round's fences become literal
    filters on it, so the survivors' plan stays a single scan plus filters.
    """
    base = materialize(df)
    current = base
    rounds = []
    for i, column in enumerate(columns, start=1):
        n, q1, q3, lower, upper = global_fences(current, column, whisker)
        if lower is None:
            current = current.where(F.lit(False))
        else:
            current = current.where(F.col(column).between(F.lit(lower), F.lit(upper)))
        rounds.append(
            {"round": i, "column_name": column, "rows_in": n, "q1": q1, "q3": q3, "lower": lower, "upper": upper}
        )
    for i, r in enumerate(rounds):
        r["rows_out"] = rounds[i + 1]["rows_in"] if i + 1 < len(rounds) else current.count()
    return current, rounds
