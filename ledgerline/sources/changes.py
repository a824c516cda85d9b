"""Changing several tables of a folder together, so that a stop in between loses nothing.

New versions of tables, or of single partitions, are written beside the tables first. Nothing has
changed until ``prepare`` records, in one small file, what takes whose place. From then on the change
is certain to happen: ``publish`` moves each new version in, and after a stop it goes on where it left
off. Replaced versions are kept in the folder of the change, never deleted.

Writers must take turns. A reader that comes between two moves can find a table or partition missing;
warehouses that are read during loads need a table format with transactions.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


class Changes:
    """A change to tables under ``root``, kept in ``<root>/_changes/<name>`` until it is published."""

    def __init__(self, spark: SparkSession, root: str, name: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name or uuid.uuid4().hex
        self.folder = f"{self.root}/_changes/{self.name}"
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def fresh(self, target: str) -> str:
        """Where to write the new version of a table or partition, given as a path under the root."""
        return f"{self.folder}/new/{target}"

    def prepare(self, targets: list[str], note: dict | None = None) -> Changes:
        """Record the change. Each target's new version takes its place; a target without one goes."""
        plan = json.dumps({"targets": [[t, self.exists(self.fresh(t))] for t in targets], "note": note or {}})
        draft = self._path(f"{self.folder}/draft")
        out = self._fs.create(draft, True)
        out.write(bytearray(plan.encode()))
        out.close()
        self.move(f"{self.folder}/draft", f"{self.folder}/plan")
        return self

    def plan(self) -> dict | None:
        """The recorded change, or null if it was never prepared."""
        if not self.exists(f"{self.folder}/plan"):
            return None
        source = self._fs.open(self._path(f"{self.folder}/plan"))
        text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        source.close()
        return json.loads(text)

    def publish(self) -> dict:
        """Put every new version in place, whatever an earlier attempt has done of it; returns the note."""
        plan = self.plan()
        for target, renewed in plan["targets"]:
            here, new, old = f"{self.root}/{target}", self.fresh(target), f"{self.folder}/old/{target}"
            waiting = self.exists(new) if renewed else not self.exists(old)
            if waiting and self.exists(here):
                self.move(here, old)
            if renewed and waiting:
                self.move(new, here)
            self.spark.catalog.refreshByPath(f"{self.root}/{target.split('/')[0]}")
        self.move(self.folder, f"{self.root}/_changed/{self.name}")
        return plan["note"]

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def move(self, source: str, goal: str) -> None:
        self._fs.mkdirs(self._path(goal).getParent())
        if not self._fs.rename(self._path(source), self._path(goal)):
            raise OSError(f"could not move {source} to {goal}")


def unfinished(spark: SparkSession, root: str, target: str | None = None) -> list[Changes]:
    """Changes under a root that were prepared but not wholly published, or those to one target."""
    every = Changes(spark, root)
    folder = every._path(f"{every.root}/_changes")
    if not every._fs.exists(folder):
        return []
    found = [Changes(spark, root, status.getPath().getName()) for status in every._fs.listStatus(folder)]
    plans = [(change, change.plan()) for change in found]
    return [change for change, plan in plans if plan and (target is None or target in [t for t, _ in plan["targets"]])]
