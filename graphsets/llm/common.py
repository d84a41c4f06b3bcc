"""Helpers that several corpus operators share: staged tables, carried rows and prefix sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphsets.sources.workspace import delete, fresh_dir

#: Rows are dealt to this many hash ranges before they are numbered. Only ids and sizes are
#: numbered, so a range stays small even for billions of rows.
RANGES = 4096


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The Parquet table ``table`` of the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def stage(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to the shared work folder and read them back.

    This cuts the lineage, and a lost executor costs only a new read of the stored files.
    """
    path = fresh_dir(rows.sparkSession, "llm", name)
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class Scratch:
    """Staged tables of one run, deleted at its end; its result must be staged before, outside of it."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.paths = spark, name, []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *error) -> None:
        for path in self.paths:
            delete(self.spark, path)

    def stage(self, rows: DataFrame) -> DataFrame:
        self.paths.append(fresh_dir(self.spark, "llm", self.name))
        rows.write.option("compression", "zstd").parquet(self.paths[-1])
        return self.spark.read.schema(rows.schema).parquet(self.paths[-1])


def with_columns(rows: DataFrame, row: str, **columns: Column) -> DataFrame:
    """Unpack the struct column ``row`` and add ``columns``; a field of the same name is replaced."""
    taken = {name.lower() for name in columns}
    kept = [f.name for f in rows.schema[row].dataType.fields if f.name.lower() not in taken]
    return rows.select(
        *[F.col(row).getField(name).alias(name) for name in kept],
        *[column.alias(name) for name, column in columns.items()],
    )


def hash_range(*columns: str | Column) -> Column:
    """A stable pseudo-random range number for a row, from 0 to ``RANGES - 1``."""
    return F.pmod(F.xxhash64(*columns), F.lit(RANGES)).cast("int")


def prefix_sums(
    rows: DataFrame,
    spread: Column,
    order: Sequence[str],
    amounts: dict[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add, per name in ``amounts``, the sum of that amount over all earlier rows.

    Rows are ordered by ``spread``, then by ``order``. ``spread`` deals them to ranges, so that
    no task sees all rows: sums inside a range come from a window, and the totals of the earlier
    ranges (at most one row per range and group) are added to them. With ``within``, each group
    has sums of its own; its columns must not be null.
    """
    keys = [*within, "_range"]
    dealt = rows.select("*", spread.alias("_range"), *[a.cast("long").alias(f"_{n}") for n, a in amounts.items()])
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(*within).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy(*keys).agg(*[F.sum(f"_{n}").alias(f"_{n}") for n in amounts])
    before = totals.select(*keys, *[F.coalesce(F.sum(f"_{n}").over(across), F.lit(0)).alias(f"_{n}_before") for n in amounts])
    summed = dealt.select("*", *[F.coalesce(F.sum(f"_{n}").over(inside), F.lit(0)).alias(f"_{n}_inside") for n in amounts])
    return summed.join(before, keys).select(
        *rows.columns, *[(F.col(f"_{n}_before") + F.col(f"_{n}_inside")).alias(n) for n in amounts]
    )
