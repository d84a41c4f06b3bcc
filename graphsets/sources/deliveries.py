"""Stored tables of many files' rows that hold only the latest delivery of each file.

Files arrive in deliveries, and a file may come again: with new content, or
spoilt and then rejected. Rows of a delivery go to a folder of their own, and
a small table of files says which delivery each file is to be read from. That
table is written anew with every delivery and takes effect in one step, by
renaming a pointer to it. So readers never see half a delivery, a delivery
that was stopped leaves no trace in what they read, and nothing of a replaced
or now rejected file survives there.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.sources.workspace import join_path, names_in, read_text, replace_text


class Deliveries:
    """The deliveries stored below the folder ``root``, with any number of tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def begin(self) -> str:
        """A name for a new delivery; write its rows to :meth:`folder` and then call :meth:`commit`."""
        return uuid.uuid4().hex

    def folder(self, table: str, delivery: str) -> str:
        """Where the rows of ``table`` from one delivery are stored."""
        return join_path(self.root, table, f"delivery={delivery}")

    def commit(self, delivery: str, files: DataFrame) -> None:
        """Let a delivery take effect: its ``files``, accepted or not, replace earlier ones of the same path.

        ``files`` holds one row per file, with ``path``, ``accepted`` and any further columns.
        """
        latest = files.withColumn("delivery", F.lit(delivery))
        if read_text(self.spark, join_path(self.root, "current")):
            earlier = self.files().join(files.select("path"), "path", "left_anti")
            latest = latest.unionByName(earlier, allowMissingColumns=True)
        latest.write.parquet(join_path(self.root, "files", delivery))
        replace_text(self.spark, join_path(self.root, "current"), delivery)

    def files(self) -> DataFrame:
        """Every file that was ever delivered, as of its latest delivery."""
        current = read_text(self.spark, join_path(self.root, "current"))
        if not current:
            raise FileNotFoundError(f"no delivery is stored in {self.root}")
        return self.spark.read.parquet(join_path(self.root, "files", current))

    def quarantine(self) -> DataFrame:
        """The files whose latest delivery was rejected."""
        return self.files().where(~F.col("accepted"))

    def latest(self, table: str, read: Callable[[list[str]], DataFrame]) -> DataFrame:
        """The stored rows of ``table`` that belong to the latest delivery of an accepted file.

        ``read`` makes ``(delivery, path, ...)`` rows of a list of folders. It gets those of deliveries
        that still count, so that what was replaced is neither listed nor opened; all if none counts.
        """
        valid = self.files().where("accepted").select("delivery", "path")
        names = {f"delivery={row['delivery']}" for row in valid.select("delivery").distinct().collect()}
        root = join_path(self.root, table)
        folders = [join_path(root, name) for name in names_in(self.spark, root) if name in names]
        return read(folders or [root]).join(valid, ["delivery", "path"], "left_semi").drop("delivery")
