"""Typed access to the input tables, with only the needed columns read.

Each loader selects and casts the columns a job uses, so Parquet scans are
pruned to them and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.sources.workspace import join_path


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def follow_edges(spark: SparkSession, data_dir: str, with_times: bool = False) -> DataFrame:
    """The follower graph's rows ``(src, dst[, followed_at, ingested_at])``."""
    cols = [F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst")]
    if with_times:
        cols += [F.col("followed_at"), F.col("ingested_at")]
    return spark.read.parquet(table_path(data_dir, "follow_edges")).select(*cols)


def claimed_labels(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Stored labellings ``(run_id, id, state)``; optionally one run only."""
    df = spark.read.parquet(table_path(data_dir, "claimed_labels")).select(
        "run_id", F.col("id").cast("long").alias("id"), F.col("state").cast("int").alias("state")
    )
    if run_id is not None:
        df = df.where(F.col("run_id") == run_id)
    return df


def _lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    # (path, line_no) identifies a line, so no row has a copy.
    return spark.read.parquet(table_path(data_dir, name)).select(
        "path", F.col("line_no").cast("long").alias("line_no"), "line"
    )


def edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw edge-list files as ``(path, line_no, line)``."""
    return _lines(spark, data_dir, "edge_lines")


def label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw labelling files as ``(path, line_no, line)``."""
    return _lines(spark, data_dir, "label_lines")


def job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted command lines ``(request_id, submitted_at, args)``."""
    return spark.read.parquet(table_path(data_dir, "job_requests")).select("request_id", "submitted_at", "args")
