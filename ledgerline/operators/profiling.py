"""Profiles and audits of a table, each returned as a DataFrame (one aggregate pass per profile)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.nulls import is_null_token
from ledgerline.functions.numbers import INFER_DOUBLE_PATTERN, INFER_INTEGER_PATTERN
from ledgerline.operators.quantiles import exact_quantiles


def _rows_of(structs) -> DataFrame:
    """Explode an array of same-shaped structs into rows."""
    return F.explode(F.array(*structs)).alias("_r")


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: position, stored type, non-null count and the table's row count."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)])
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(t).alias("data_type"),
            F.col(f"_nn{i}").cast("bigint").alias("non_null"),
            F.col("_rows").cast("bigint").alias("row_count"),
        )
        for i, (c, t) in enumerate(df.dtypes)
    ]
    return counts.select(_rows_of(structs)).select("_r.*")


def null_counts(df: DataFrame, columns) -> DataFrame:
    """Per column: rows that are null or hold a null token, and rows that are truly null."""
    aggs = []
    for i, c in enumerate(columns):
        aggs.append(F.count_if(is_null_token(c)).alias(f"_t{i}"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
    counts = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_t{i}").cast("bigint").alias("null_count"),
            F.col(f"_n{i}").cast("bigint").alias("raw_null_count"),
        )
        for i, c in enumerate(columns)
    ]
    return counts.select(_rows_of(structs)).select("_r.*")


def _long_values(df: DataFrame, columns) -> DataFrame:
    """(column_name, value) pairs for every non-null value of the listed text columns."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("_p")
    ).select("_p.*")
    return long.where(F.col("value").isNotNull())


def value_counts(df: DataFrame, columns) -> DataFrame:
    """Frequency of each exact non-null value per column, largest first."""
    counted = _long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    return counted.orderBy("column_name", F.desc("count"), "value")


def profile_categorical(df: DataFrame, columns) -> DataFrame:
    """Per column: non-null count, distinct count, most frequent value (ties: smallest) and its count.

    One pass: values are counted per (column, value) with map-side combining, then summarised per
    column; columns with no values still get a row.
    """
    counted = _long_values(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    summary = counted.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("count"),
        F.count(F.lit(1)).cast("bigint").alias("unique"),
        # Largest count first, ties to the smallest value.
        F.min_by(F.col("value"), F.struct(-F.col("_n"), F.col("value"))).alias("top"),
        F.max("_n").cast("bigint").alias("freq"),
    )
    spark = df.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return (
        F.broadcast(names)
        .join(summary, "column_name", "left")
        .select(
            "column_name",
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            F.coalesce(F.col("unique"), F.lit(0)).cast("bigint").alias("unique"),
            "top",
            "freq",
        )
    )


def profile_numeric(df: DataFrame, columns) -> DataFrame:
    """Per numeric column: count, mean, sample deviation, min, exact quartiles and max."""
    long = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])).alias("_p")
    ).select("_p.*")
    basic = long.groupBy("column_name").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quart = exact_quantiles(long, "v", [0.25, 0.5, 0.75], by=["column_name"], names=["p25", "p50", "p75"])
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = F.broadcast(names).join(basic, "column_name", "left").join(quart.drop("n"), "column_name", "left")
    return out.select(
        "column_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        "p25",
        "p50",
        "p75",
        "max",
    )


def summarize(df: DataFrame, columns) -> DataFrame:
    """Per column: count, mean, min and max of the rows given (zero rows give count 0 and nulls)."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"_c{i}"), F.avg(v).alias(f"_m{i}"), F.min(v).alias(f"_lo{i}"), F.max(v).alias(f"_hi{i}")]
    one = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_c{i}").cast("bigint").alias("count"),
            F.col(f"_m{i}").alias("mean"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(columns)
    ]
    return one.select(_rows_of(structs)).select("_r.*")


def infer_types(df: DataFrame, columns) -> DataFrame:
    """Reader-style type inference per text column: bigint, else double, else string.

    ``bad_values`` counts the non-null values that rule out the next narrower type.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"_n{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(INFER_INTEGER_PATTERN)).alias(f"_ni{i}"),
            F.count_if(v.isNotNull() & ~v.rlike(INFER_DOUBLE_PATTERN)).alias(f"_nd{i}"),
        ]
    one = df.agg(*aggs)
    structs = []
    for i, c in enumerate(columns):
        n, not_int, not_dbl = F.col(f"_n{i}"), F.col(f"_ni{i}"), F.col(f"_nd{i}")
        inferred = F.when(n == 0, "string").when(not_int == 0, "bigint").when(not_dbl == 0, "double").otherwise("string")
        bad = F.when(n == 0, 0).when(not_int == 0, 0).when(not_dbl == 0, not_int).otherwise(not_dbl)
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.lit(i + 1).alias("position"),
                inferred.alias("inferred_type"),
                bad.cast("bigint").alias("bad_values"),
            )
        )
    return one.select(_rows_of(structs)).select("_r.*")
