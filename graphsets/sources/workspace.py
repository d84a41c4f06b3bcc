"""Where jobs keep their intermediate and output tables.

Iterative jobs cut their lineage by writing each round as Parquet and
reading it back; this also makes them resumable after a stop and robust to
lost executors. Those tables must live on storage every executor can reach,
so the default location is the session's checkpoint directory (set with
``SparkContext.setCheckpointDir`` or ``spark.checkpoint.dir``). A caller may
instead name a folder explicitly, or set the ``graphsets.work.dir`` option.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "graphsets.work.dir"


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts if p]])


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder that the user named, or None.

    Spark adds a new random folder to it in each session; a job can only
    find its earlier state in the folder above that one.
    """
    named = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if named:
        return named
    found = spark.sparkContext.getCheckpointDir()
    return found.rstrip("/").rsplit("/", 1)[0] if found else None


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the configured work directory, joined with ``parts``.

    Uses ``graphsets.work.dir`` when set, else the checkpoint folder, else
    the warehouse folder, where the session writes managed tables. All
    outlive the session, so a restarted job finds its earlier state.
    """
    base = (
        spark.conf.get(WORK_DIR_CONF, None)
        or checkpoint_dir(spark)
        or spark.conf.get("spark.sql.warehouse.dir", None)
    )
    if not base:
        raise RuntimeError(
            "no shared work folder: set the session's checkpoint directory "
            f"(SparkContext.setCheckpointDir) or the {WORK_DIR_CONF!r} option"
        )
    return _join(base, "graphsets", *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder under the work directory for one run."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def join_path(base: str, *parts: str) -> str:
    """Join path segments with '/', for local paths and URIs alike."""
    return _join(base, *parts)


def _located(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is stored at ``path``; storage errors are raised."""
    files, found = _located(spark, path)
    return files.exists(found)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """The names of the files and folders right below the folder ``path``."""
    files, found = _located(spark, path)
    return [entry.getPath().getName() for entry in files.listStatus(found)]


def delete(spark: SparkSession, path: str) -> None:
    """Delete a table that the caller wrote in the same run."""
    files, found = _located(spark, path)
    files.delete(found, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Store a short text such as a progress record, replacing the one at ``path``."""
    files, found = _located(spark, path)
    stream = files.create(found, True)
    stream.write(bytearray(text.encode()))
    stream.close()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Store a short text so that readers find either the earlier one or this one, never a part of it."""
    write_text(spark, f"{path}.new", text)
    hadoop = spark._jvm.org.apache.hadoop.fs
    kind = getattr(hadoop, "Options$Rename")
    how = spark.sparkContext._gateway.new_array(kind, 1)
    how[0] = kind.OVERWRITE
    files, found = _located(spark, path)
    context = hadoop.FileContext.getFileContext(files.getUri(), spark._jsc.hadoopConfiguration())
    context.rename(files.makeQualified(hadoop.Path(f"{path}.new")), files.makeQualified(found), how)


def read_text(spark: SparkSession, path: str) -> str:
    """The text stored at ``path``; empty if there is none or its writer was stopped halfway."""
    files, found = _located(spark, path)
    if not files.exists(found):
        return ""
    stream = files.open(found)
    text = spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return text
