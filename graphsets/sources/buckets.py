"""A stored table with an ``id`` column that is read and updated by hash bucket of the id.

A few changed ids touch a few buckets, so looking up their rows or storing
new ones costs no pass over the table. Rows are written to new folders; a
short text says which folders hold each bucket and which batch came last. It
is replaced in one step, so that readers see all of a batch or nothing, and a
batch that is replayed after a failure is recognised.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.sources.workspace import join_path, names_in, read_text, replace_text

BUCKETS = 256
#: A bucket of appended rows is written anew once it lies in so many folders.
MOST_FOLDERS = 10


class BucketTable:
    """The table stored below ``root``. ``schema`` names its columns, among them ``id BIGINT``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root, schema
        self.columns = [part.split()[0] for part in schema.split(",")]

    def _state(self) -> dict:
        text = read_text(self.spark, join_path(self.root, "current"))
        return json.loads(text) if text else {"batch": -1, "folders": {}}

    @property
    def batch(self) -> int:
        """The last batch that took effect, -1 before the first."""
        return self._state()["batch"]

    def buckets_of(self, rows: DataFrame) -> list[int]:
        """The buckets of the ids in ``rows``: at most ``BUCKETS`` numbers."""
        return sorted(row[0] for row in rows.select(self._bucket().alias("bucket")).distinct().collect())

    @staticmethod
    def _bucket():
        return F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int")

    def read(self, buckets: Iterable[int] | None = None) -> DataFrame:
        """All rows, or only those in some buckets; no other files are opened."""
        folders = self._state()["folders"]
        return self._rows(folders if buckets is None else {str(b): folders[str(b)] for b in buckets if str(b) in folders})

    def _rows(self, folders: dict[str, list[str]]) -> DataFrame:
        """The rows that lie in these folders of each bucket."""
        paths = [join_path(self.root, "rows", folder, f"bucket={b}") for b, names in folders.items() for folder in names]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def lookup(self, ids: DataFrame) -> DataFrame:
        """The rows of the ids in ``ids``."""
        return self.read(self.buckets_of(ids)).join(ids.select("id"), "id", "left_semi").select(*self.columns)

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        """Store rows in a new folder; returns its name and the buckets that have rows in it."""
        folder = uuid.uuid4().hex
        path = join_path(self.root, "rows", folder)
        # Rebalancing splits a bucket with a very frequent id over several tasks.
        dealt = rows.select(*self.columns, self._bucket().alias("bucket")).hint("rebalance", "bucket")
        dealt.write.partitionBy("bucket").parquet(path)
        return folder, [name.removeprefix("bucket=") for name in names_in(self.spark, path) if name.startswith("bucket=")]

    def _commit(self, batch: int, folders: dict) -> None:
        replace_text(self.spark, join_path(self.root, "current"), json.dumps({"batch": batch, "folders": folders}))

    def append(self, rows: DataFrame, batch: int) -> None:
        """Add rows; nothing happens if ``batch`` or a later one has taken effect already."""
        state = self._state()
        if state["batch"] >= batch:
            return
        new, touched = self._write(rows)
        folders = state["folders"] | {b: [*state["folders"].get(b, []), new] for b in touched}
        full = [b for b in touched if len(folders[b]) > MOST_FOLDERS]
        if full:
            packed, _ = self._write(self._rows({b: folders[b] for b in full}))
            folders |= {b: [packed] for b in full}
        self._commit(batch, folders)

    def upsert(self, rows: DataFrame, batch: int, add: str | None = None) -> None:
        """Store rows with distinct ids, each in place of the id's earlier row.

        With ``add``, the values of that column are added to the earlier ones instead. Nothing
        happens if ``batch`` or a later one has taken effect already.
        """
        state = self._state()
        if state["batch"] >= batch:
            return
        new, touched = self._write(rows)
        earlier = {b: state["folders"][b] for b in touched if b in state["folders"]}
        if earlier:
            # The new rows are read back, not worked out again.
            rows, old = self._rows({b: [new] for b in touched}), self._rows(earlier)
            if add:
                merged = old.unionByName(rows).groupBy("id").agg(F.sum(add).alias(add))
            else:
                merged = old.join(rows.select("id"), "id", "left_anti").unionByName(rows)
            new, touched = self._write(merged)
        self._commit(batch, state["folders"] | {b: [new] for b in touched})
