"""Erasing customers from every stored table on request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.changes import Changes, unfinished
from ledgerline.sources.sinks import FolderWarehouse, run_writes, write_counted


def erase_customers(spark: SparkSession, warehouse: FolderWarehouse, tables: Sequence[str], customer_ids: Sequence[str]) -> DataFrame:
    """Replace each table by its rows of other customers; returns rows_before, rows_erased and rows_after.

    Ids are compared exactly. Rows without a CustomerID stay, as do repeats. The remaining rows of all
    tables are written first and take the old tables' places together, so a failed write leaves every
    table as it was, and a stop while they change places is made good by the next call. The replaced
    versions, which still hold the customers, lie in the warehouse's ``_changed`` folder until they are
    deleted there.
    """
    for change in unfinished(spark, warehouse.root):
        change.publish()
    ids = spark.createDataFrame([(i,) for i in sorted(set(customer_ids))], "CustomerID string")
    change = Changes(spark, warehouse.root)

    def keep(name: str) -> tuple[int, int]:
        table = warehouse.read(spark, name)
        kept = table.join(ids, "CustomerID", "left_anti").select(*table.columns)
        after = write_counted(kept, lambda df: df.write.format(warehouse.fmt).save(change.fresh(name)))
        return table.count(), after

    counts = run_writes({name: lambda name=name: keep(name) for name in tables})
    change.prepare(list(tables)).publish()
    rows = [(name, before, before - after, after) for name, (before, after) in counts.items()]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")
