"""Where the load jobs write: a folder of tables, a catalog database, or a JDBC database.

All three expose the same small interface (``replace``, ``append``, ``read``), so a job can be
pointed at files in tests and at a database in production. Each write is one distributed Spark
write; nothing passes through the driver.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_dir
from ledgerline.sources.changes import Changes, unfinished


def write_counted(df: DataFrame, write) -> int:
    """Run ``write(df_observed)`` and return how many rows it wrote, counted during the write."""
    obs = Observation(f"rows-{uuid.uuid4().hex}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    write(observed)
    return int(obs.get.get("rows", 0) or 0)


class FolderWarehouse:
    """Tables stored as ``<root>/<name>`` in a columnar file format (Parquet by default)."""

    def __init__(self, root: str, fmt: str = "parquet"):
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def replace(self, name: str, df: DataFrame) -> int:
        """Put ``df`` in place of the table, which ``df`` may itself be derived from.

        The new rows are written beside the table, then the two change places, so a write that
        fails leaves the table as it was. If the job stops while they do, the next reader finishes it.
        """
        change = Changes(df.sparkSession, self.root)
        rows = write_counted(df, lambda d: d.write.format(self.fmt).save(change.fresh(name)))
        change.prepare([name]).publish()
        return rows

    def append(self, name: str, df: DataFrame, batch_size: int | None = None) -> int:
        return write_counted(df, lambda d: d.write.mode("append").format(self.fmt).save(self.path(name)))

    def write_partitions(self, name: str, df: DataFrame, partition_by) -> int:
        """Overwrite only the partitions present in ``df``; other partitions are left as they are."""
        return write_counted(
            df,
            lambda d: d.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .format(self.fmt)
            .save(self.path(name)),
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        self.exists(spark, name)
        return spark.read.format(self.fmt).load(self.path(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        """Whether the table is there, after finishing a replacement of it that a stop cut short."""
        changes = Changes(spark, self.root)
        if not changes.exists(self.path(name)):
            for change in unfinished(spark, self.root, name):
                change.publish()
        return changes.exists(self.path(name))


class CatalogWarehouse:
    """Tables addressed as ``<database>.<name>`` in the session catalog."""

    def __init__(self, database: str, location: str | None = None):
        self.database = database
        self.location = location

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def ensure(self, spark: SparkSession):
        where = f" LOCATION '{self.location}'" if self.location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}{where}")

    def replace(self, name: str, df: DataFrame) -> int:
        self.ensure(df.sparkSession)
        return write_counted(df, lambda d: d.write.mode("overwrite").saveAsTable(self.qualified(name)))

    def append(self, name: str, df: DataFrame, batch_size: int | None = None) -> int:
        self.ensure(df.sparkSession)
        return write_counted(df, lambda d: d.write.mode("append").saveAsTable(self.qualified(name)))

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.table(self.qualified(name))

    def exists(self, spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(self.qualified(name))


class JdbcWarehouse:
    """Tables in a relational database reached over JDBC.

    Inserts go in batches of ``batch_size`` rows; ``num_partitions`` caps concurrent connections.
    Reads can be split on a numeric column with ``partition_column`` and bounds.
    """

    def __init__(self, url: str, properties: dict | None = None, batch_size: int = 1000, num_partitions: int = 8):
        self.url = url
        self.properties = dict(properties or {})
        self.batch_size = batch_size
        self.num_partitions = num_partitions

    def _writer(self, d: DataFrame, mode: str, batch_size: int | None):
        return (
            d.write.format("jdbc")
            .option("url", self.url)
            .option("batchsize", batch_size or self.batch_size)
            .option("numPartitions", self.num_partitions)
            .options(**self.properties)
            .mode(mode)
        )

    def replace(self, name: str, df: DataFrame) -> int:
        return write_counted(df, lambda d: self._writer(d, "overwrite", None).option("dbtable", name).save())

    def append(self, name: str, df: DataFrame, batch_size: int | None = None) -> int:
        return write_counted(df, lambda d: self._writer(d, "append", batch_size).option("dbtable", name).save())

    def read(self, spark: SparkSession, name: str, partition_column=None, lower=None, upper=None) -> DataFrame:
        reader = spark.read.format("jdbc").option("url", self.url).option("dbtable", name).options(**self.properties)
        if partition_column is not None:
            reader = (
                reader.option("partitionColumn", partition_column)
                .option("lowerBound", lower)
                .option("upperBound", upper)
                .option("numPartitions", self.num_partitions)
            )
        return reader.load()


def run_writes(writes: dict, max_parallel: int = 6) -> dict:
    """Run independent writes as concurrent Spark jobs; returns each write's result by name.

    Small tables alone do not fill a cluster, so their writes are submitted together and share
    the executors; each write still commits on its own.
    """
    from concurrent.futures import ThreadPoolExecutor

    if len(writes) <= 1:
        return {name: fn() for name, fn in writes.items()}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(writes))) as pool:
        futures = {name: pool.submit(fn) for name, fn in writes.items()}
        return {name: f.result() for name, f in futures.items()}


def write_csv_snappy(df: DataFrame, path: str, partition_by=()) -> int:
    """Headed CSV compressed with Snappy, optionally partitioned into key folders."""

    def write(d):
        w = d.write.mode("overwrite").option("header", True).option("compression", "snappy")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.csv(path)

    return write_counted(df, write)


def scratch_warehouse(spark: SparkSession, label: str) -> FolderWarehouse:
    """A fresh folder of tables for one run, inside the session's checkpoint folder.

    The checkpoint folder is the shared location the cluster provides for intermediate data;
    without one, the session's table warehouse location is used.
    """
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if root is None:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) to write working tables")
    return FolderWarehouse(os.path.join(root, "ledgerline", f"{label}-{uuid.uuid4().hex[:12]}"))
