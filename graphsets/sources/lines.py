"""Strict readers and writers for headerless ``src,dst`` and ``id,state`` files.

Raw files arrive either as files on storage or as a table of lines
``(path, line_no, line)``; both go through the same strict line rules (see
:mod:`graphsets.functions.parse`). Schemas are always explicit, never
inferred. A file is *accepted* only when every one of its lines is valid,
and for labellings only when no id is given two different states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.functions.parse import parse_pair, strict_integer
from graphsets.sources.workspace import fresh_dir

def parse_edge_lines(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """``(path, line_no, line)`` → ``(path, line_no, src, dst, valid[, line])``; ids null when invalid."""
    p = parse_pair(F.col("line"), "bigint")
    return lines.select(
        "path",
        "line_no",
        p["first"].alias("src"),
        p["second"].alias("dst"),
        p["valid"].alias("valid"),
        *(["line"] if keep_line else []),
    )


def parse_label_lines(lines: DataFrame) -> DataFrame:
    """``(path, line_no, line)`` → ``(path, line_no, id, state, valid)``; state must fit 32 bits."""
    p = parse_pair(F.col("line"), "int")
    return lines.select(
        "path",
        "line_no",
        p["first"].alias("id"),
        p["second"].alias("state"),
        p["valid"].alias("valid"),
    )


def file_quality(parsed: DataFrame) -> DataFrame:
    """Per file: ``(path, total_lines, bad_lines, first_bad_line, accepted)``.

    A single grouped aggregation; ``first_bad_line`` is null for a clean file.
    """
    return parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(~F.col("valid")).alias("bad_lines"),
        F.min(F.when(~F.col("valid"), F.col("line_no"))).alias("first_bad_line"),
    ).withColumn("accepted", F.col("bad_lines") == 0)


def label_conflicts(parsed_labels: DataFrame) -> DataFrame:
    """Per file, ids given two or more states among valid lines.

    Output ``(path, conflicting_ids, first_conflict_line)``: the smallest
    line number at which a valid line gives an id a state different from an
    earlier line's. Only files with a conflict have a row.

    Most ids have one state only. Those with several are found by a grouping that is pre-aggregated
    map-side, and stored. A few of them are then known to be few and are broadcast to the lines, so
    an id repeated on a huge share of the lines is not gathered in one task. The first conflict is
    the second-earliest of the lines where an id gets a state for the first time.
    """
    spark = parsed_labels.sparkSession
    valid = parsed_labels.where(F.col("valid"))
    several = (
        valid.groupBy("path", "id")
        .agg(F.min("line_no").alias("first_line"), (F.min("state") != F.max("state")).alias("several"))
        .where("several")
        .drop("several")
    )
    folder = fresh_dir(spark, "conflicts")
    several.write.parquet(folder)
    several = spark.read.schema(several.schema).parquet(folder)
    per_state = valid.join(several, ["path", "id"]).groupBy("path", "id", "state", "first_line").agg(
        F.min("line_no").alias("first_seen")
    )
    later = (
        per_state.where(F.col("first_seen") > F.col("first_line"))
        .groupBy("path", "id")
        .agg(F.min("first_seen").alias("first_conflict_line"))
    )
    return later.groupBy("path").agg(
        F.count(F.lit(1)).alias("conflicting_ids"), F.min("first_conflict_line").alias("first_conflict_line")
    )


def _text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files at ``path`` (splittable, so large files read in parallel)."""
    return spark.read.text(path).select(F.input_file_name().alias("path"), F.col("value").alias("line"))


def _fail(kind: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"invalid {kind} line in "), F.col("path"), F.lit(": "), F.col("line")))


def _sure(valid: Column, error: Column) -> Column:
    """A filter that every valid row passes and any other fails the job, whichever columns are read."""
    return F.when(valid, F.lit(True)).otherwise(error.cast("boolean"))


def read_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read an edge-list file or folder strictly as ``(src, dst)``; any invalid line fails the job."""
    p = parse_pair(F.col("line"), "bigint")
    return _text(spark, path).where(_sure(p["valid"], _fail("edge"))).select(p["first"].alias("src"), p["second"].alias("dst"))


def read_labels(spark: SparkSession, path: str, allow_null_state: bool = False) -> DataFrame:
    """Read a labelling file or folder strictly as ``(id, state)``; any invalid line fails the job.

    With ``allow_null_state`` a line ``id,`` (an empty state field, as
    :func:`write_labels` writes a null state) reads as a null state.
    """
    p = parse_pair(F.col("line"), "int")
    null_state = F.lit(False)
    id_value = p["first"]
    if allow_null_state:
        head = F.split(F.col("line"), ",", -1)
        null_state = F.col("line").rlike(r"\A[+-]?[0-9]+,\z")
        id_value = F.coalesce(p["first"], F.when(null_state, strict_integer(F.get(head, 0), "bigint")))
    ok = p["valid"] | (null_state & id_value.isNotNull())
    return _text(spark, path).where(_sure(ok, _fail("label"))).select(id_value.alias("id"), p["second"].alias("state"))


def read_labels_by(spark: SparkSession, root: str, *folder_cols: str, folders: list[str] | None = None) -> DataFrame:
    """Read folders written by :func:`write_labels_by` strictly as ``(folder_cols..., id, state)``.

    Any invalid line fails the job; the folder values come from the folder names, outermost first.
    ``folders`` names those below ``root`` to read, if not all.
    """
    schema = ", ".join(["value STRING", *[f"`{c}` STRING" for c in folder_cols]])
    text = spark.read.schema(schema).option("basePath", root).text(folders or [root])
    p = parse_pair(F.col("value"), "int")
    bad = F.raise_error(F.concat(F.lit("invalid label line: "), F.col("value")))
    return text.where(_sure(p["valid"], bad)).select(*folder_cols, p["first"].alias("id"), p["second"].alias("state"))


def write_labels(labels: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``(id, state)`` as headerless ``id,state`` CSV lines, replacing ``path``.

    With ``single_file`` the rows go through one partition so the folder
    holds exactly one data file; the upstream stages stay parallel. A null
    state is written as an empty field.
    """
    out = labels.select(F.col("id").cast("long"), F.col("state").cast("int"))
    if single_file:
        out = out.repartition(1)
    out.write.mode("overwrite").option("header", "false").csv(path)


def write_labels_by(labels: DataFrame, root: str, folder_col: str, single_file: bool = True) -> None:
    """Write one labelling per value of ``folder_col`` under ``root``, in one parallel job.

    Each value gets the folder ``root/<folder_col>=<value>`` holding
    headerless ``id,state`` lines; with ``single_file`` exactly one data file
    per folder. Only the folders being written are replaced; others under
    ``root`` are left alone.
    """
    out = labels.select(folder_col, F.col("id").cast("long"), F.col("state").cast("int"))
    if single_file:
        out = out.repartition(folder_col)
    (
        out.write.mode("overwrite")
        .option("header", "false")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(folder_col)
        .csv(root)
    )
