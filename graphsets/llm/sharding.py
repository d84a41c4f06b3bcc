"""Cutting a corpus into contiguous shards of near equal size."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphsets.llm.common import prefix_sums, read_table, with_columns


def _id_ranges(ids: DataFrame, doc_id: str, ranges: int) -> DataFrame:
    """Add ``part``: the number of the id range that a row lies in, by quantiles of the ids."""
    shares = [i / ranges for i in range(1, ranges)]
    cuts = ids.agg(F.percentile_approx(F.col(doc_id).cast("double"), shares, 20 * ranges)).first()[0] or []
    splits = [-float("inf"), *sorted(set(cuts or [0.0])), float("inf")]
    found = Bucketizer(splits=splits, inputCol="_at", outputCol="part", handleInvalid="keep")
    return found.transform(ids.withColumn("_at", F.col(doc_id).cast("double"))).drop("_at")


def shard(
    docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text", ranges: int = 512
) -> DataFrame:
    """Put every row into one of ``shards`` contiguous runs of ids with near equal bytes.

    Adds ``size`` (UTF-8 bytes of the text plus 1; a null text has none), ``shard`` and ``slot``
    (the place in the shard, gapless from 0). Ids are dealt to ranges; the bytes before a row are
    the totals of earlier ranges plus the sum inside its own, and shard ``k`` takes the rows whose
    middle byte lies in the ``k``-th equal part of all bytes. So a shard is off its target by less
    than the largest row. Only ids and sizes are sorted; the texts move once.

    Rows that repeat an id stay together, in consecutive slots; a null id counts as an id of its
    own, after all others. More shards than rows leaves some empty. A column already named like
    an added one is replaced.
    """
    size: Column = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    ids = docs.groupBy(F.col(doc_id).alias("id")).agg(F.sum(size).alias("bytes"), F.count("*").alias("n"))
    total = docs.agg(F.sum(size)).first()[0] or 1
    parts = _id_ranges(ids, "id", ranges)
    summed = prefix_sums(parts, F.col("part"), ["id"], {"bytes_before": F.col("bytes"), "rows_before": F.col("n")})
    target = F.expr(f"least({shards - 1}, (2 * bytes_before + bytes) * {shards} div (2 * {total}L))").cast("int")
    placed = summed.select("id", "rows_before", target.alias("shard"))
    first = placed.groupBy("shard").agg(F.min("rows_before").alias("first_row"))  # one row per shard
    placed = placed.join(F.broadcast(first), "shard").select("id", "shard", (F.col("rows_before") - F.col("first_row")).alias("slot"))

    rows = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("row_id"), size.alias("size"))
    joined = rows.join(placed, F.col("row_id").eqNullSafe(F.col("id")))
    again = F.row_number().over(Window.partitionBy("row_id").orderBy("size")) - 1
    return with_columns(joined, "row", size=F.col("size"), shard=F.col("shard"), slot=F.col("slot") + again)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with a checksum of its text to verify the shards."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard(docs, shards=16).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
