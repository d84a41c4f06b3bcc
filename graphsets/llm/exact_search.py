"""Exact search for the largest inner products of quantised vectors, with a table of pivot distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphsets.llm.common import read_table
from graphsets.llm.pivot_table import PivotTable

LONG = np.iinfo(np.int64)


def _search(k: int, scale: float):
    """Searches one shard for one block of queries."""

    def search(found: pa.Table) -> pa.Table:
        size = len(found["vector"][0])
        vectors = found["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        vectors = np.floor(scale * vectors.reshape(len(found), size))
        ids, asks = found["id"].to_numpy(), found["asks"].to_numpy(zero_copy_only=False)
        held = np.flatnonzero(~asks)[np.argsort(ids[~asks], kind="stable")]  # so the lower row has the smaller id
        query_ids, held_ids = ids[asks], ids[held]
        with np.errstate(over="ignore", invalid="ignore"):  # huge components leave no bound, and all rows are evaluated
            best = PivotTable(vectors[held]).search(
                vectors[asks], lambda queries, rows: query_ids[queries][:, None] == held_ids[rows], k
            )
        best = [x or (np.empty(0, np.int64),) * 2 for x in best]
        return pa.table(
            {
                "query_id": np.repeat(query_ids, [len(rows) for rows, _ in best]),
                "vec_id": np.concatenate([held_ids[:0], *[held_ids[rows] for rows, _ in best]]),
                "score": np.concatenate([held_ids[:0], *[np.clip(s, LONG.min, LONG.max).astype(np.int64) for _, s in best]]),
            }
        )

    return search


def largest_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    scale: float = 256.0,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 20_000,
    block_queries: int = 20_000,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` marks, exactly.

    Each component ``x`` counts as the whole number ``floor(scale * x)``. Rows are dealt to shards
    by a hash of their id. Each task tables the distances of one shard's rows to its pivots,
    evaluates them for one block of queries in the order of their bounds, and stops where no bound
    can still beat the ``k``-th score; the best rows of all shards are then ranked. A vector is
    copied once for each block of queries, so its copies are far cheaper than the products that
    they serve. Returns ``query_id, rank, vec_id, score``, best first, ties to the smaller id.

    Rows with the query's own id are no candidates. Vectors that are null or hold a null or
    non-finite component take no part, nor do rows without an id, and only vectors of the same
    length are compared. Repeated rows are separate candidates; if an id repeats among the queries,
    its smallest vector is asked. Scores beyond 64 bits are cut to that range.
    """
    # The comparison with infinity is false for NaN too, as Spark holds NaN for the largest number.
    fine = F.forall(F.col(vector), lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < float("inf")))
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")).where(
        F.coalesce(fine, F.lit(False)) & F.col(vec_id).isNotNull()
    )
    n, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = 1 + n // shard_rows, 1 + n_queries // block_queries
    held = rows.select(
        "id", "vector", F.lit(False).alias("asks"), F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    asked = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector")).select(
        "id", "vector", F.lit(True).alias("asks"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
    )
    found = (
        held.unionByName(asked)
        .select("*", F.size("vector").alias("length"))
        .groupBy("shard", "block", "length")
        .applyInArrow(_search(k, scale), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 embeddings with the largest quantised inner product for every fiftieth one."""
    return largest_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
