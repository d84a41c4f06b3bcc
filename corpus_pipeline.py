"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. A stage's result is stored and
read again before the next stage runs, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.llm import exact_dedup, mixing, near_dedup, packing, quality
from graphsets.llm.common import read_table, stage

#: Documents of a source that follow each other in the mix.
BLOCK_ROWS = 4


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier holds for poor."""
    return docs.where(quality.fit_scorer(docs)(F.col("text")) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts. Rows without an id count as one document."""
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    groups = exact_dedup.exact_duplicates(docs, F.col("doc_id") <= F.lit(middle))
    kept = groups.where("kept").select(F.col("doc_id").alias("id"), F.unhex("text_sha256").alias("digest")).distinct()
    keyed = docs.withColumn("_digest", F.unhex(exact_dedup.text_digest(F.col("text"))))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("_digest") == F.col("digest"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each class of similar texts, and all rows without an id."""
    classes = near_dedup.near_duplicates(docs)
    dropped = classes.where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lay the documents out in the order of the mix and number them by it, as ``mix_position``."""
    rows = docs.drop("mix_position").select(F.struct("*").alias("row"), "source", "doc_id")
    mixed = mixing.mix_sources(rows, mixing.SOURCE_WEIGHTS, block_rows=BLOCK_ROWS)
    position = F.col("block") * BLOCK_ROWS + F.col("block_row")
    return mixed.repartitionByRange("block").sortWithinPartitions("block", "block_row").select("row.*", position.alias("mix_position"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens, in the order of the mix: one row per piece, with its ids."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), position="mix_position")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents of ``data_dir``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
