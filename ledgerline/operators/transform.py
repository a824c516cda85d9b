"""Table-level building blocks of the job graph: field mappings and user steps with named outputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def apply_mapping(df: DataFrame, mappings) -> DataFrame:
    """Keep, rename and cast fields in one projection.

    ``mappings`` is a list of ``(source, target, spark_type)``; ``spark_type`` None keeps the type.
    Fields not listed are dropped.
    """
    cols = []
    for source, target, typ in mappings:
        c = F.col(f"`{source}`")
        cols.append((c.cast(typ) if typ else c).alias(target))
    return df.select(*cols)


def custom_transform(df: DataFrame, step: Callable[[DataFrame], object]) -> dict[str, DataFrame]:
    """Run a user's table-level step; its outputs come back as a name -> DataFrame collection.

    A step may return one DataFrame (named ``output``), a mapping of names to DataFrames, or a
    sequence (named by position).
    """
    out = step(df)
    if isinstance(out, DataFrame):
        return {"output": out}
    if isinstance(out, Mapping):
        return dict(out)
    return {str(i): d for i, d in enumerate(out)}


def select_from_collection(collection: Mapping[str, DataFrame], key=0) -> DataFrame:
    """Pick one DataFrame from a step's outputs, by name or by position."""
    if isinstance(key, int):
        return list(collection.values())[key]
    return collection[key]
