"""Where a session cuts lineage."""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def checkpoint_dir(spark) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, so later passes re-read the result.

    The rows are written as a Parquet table under the session's checkpoint folder (the shared
    location the cluster names for intermediate data) and read back: the result survives the
    loss of executors, is compressed and columnar, and carries file sizes the planner can use.
    Without a checkpoint folder the rows are persisted to memory and disk instead, and lost
    blocks are recomputed from the lineage.
    """
    root = checkpoint_dir(df.sparkSession)
    if root:
        path = f"{root.rstrip('/')}/ledgerline-stage/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def materialize_observed(df: DataFrame, **metrics):
    """``materialize`` that also returns aggregate metrics observed while the rows are written.

    ``metrics`` maps names to aggregate expressions (for example ``rows=F.count(F.lit(1))``); they
    are computed in the same pass as the write, saving a separate job.
    """
    from pyspark.sql import Observation

    obs = Observation(f"stage-{uuid.uuid4().hex}")
    observed = df.observe(obs, *[expr.alias(name) for name, expr in metrics.items()])
    staged = materialize(observed)
    return staged, dict(obs.get)
