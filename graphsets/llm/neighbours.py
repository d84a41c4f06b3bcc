"""Approximate nearest neighbours by largest inner product, with vantage-point trees per shard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphsets.llm.common import read_table
from graphsets.llm.vantage_tree import VantageTree

#: The hardest pruning that is tried.
FACTOR = 4.0
#: So many queries of each search show what pruning costs; it must leave this share of their neighbours.
SAMPLE, RECALL = 64, 0.95


def _safe_factor(tree: VantageTree, queries: np.ndarray, k: int, factor: float) -> float:
    """The hardest pruning up to ``factor`` that keeps enough neighbours of a sample; 1 is exact."""
    sample = queries[:: 1 + len(queries) // SAMPLE]
    k = min(k, len(tree.vectors))
    if not k or not len(sample):
        return factor
    least = np.sort(sample @ tree.vectors.T, axis=1)[:, -k, None]
    while factor > 1:
        if (tree.search(sample, k, factor)[1] >= least - 1e-9 * np.abs(least)).mean() >= RECALL:
            return factor
        factor /= 2
    return 1.0


def _search(k: int, factor: float):
    """Searches one shard for one block of queries."""

    def search(found: pa.Table) -> pa.Table:
        ids = found["id"].to_numpy()
        size = len(found["vector"][0])
        vectors = found["vector"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, size)
        asks = found["asks"].to_numpy()
        queries, query_ids = vectors[asks], ids[asks]
        order = np.flatnonzero(~asks)[np.argsort(ids[~asks], kind="stable")]
        distinct, group = np.unique(vectors[order], axis=0, return_inverse=True)
        del vectors  # the tree keeps a copy of the distinct ones
        by_group = np.argsort(group.ravel(), kind="stable")  # ids ascend within each group
        starts = np.searchsorted(group.ravel()[by_group], np.arange(len(distinct) + 1))
        # One more than k, as a query's own row is no candidate.
        tree = VantageTree(distinct)
        rows, _ = tree.search(queries, k + 1, _safe_factor(tree, queries, k + 1, factor))
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for query, query_id, best in zip(queries, query_ids, rows):
            best = best[best >= 0]
            own = (distinct[best] * query).sum(axis=1)
            # Of equal vectors only the first k + 1 ids can be among the k nearest.
            members = [ids[order[by_group[starts[g] : min(starts[g] + k + 1, starts[g + 1])]]] for g in best]
            near = np.concatenate([np.empty(0, np.int64), *members])
            scores = np.repeat(own, [len(m) for m in members])
            keep = near != query_id
            top = np.lexsort((near[keep], -scores[keep]))[:k]
            out.append((np.full(len(top), query_id), near[keep][top], scores[keep][top]))
        columns = [np.concatenate(parts) for parts in zip(*out)] if out else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    factor: float = FACTOR,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    shard_rows: int = 10_000,
    block_queries: int = 2_000,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row that ``is_query`` marks.

    Rows are dealt to shards by a hash of their id. Each task indexes one shard and searches it
    for one block of queries; the best rows of all shards are then ranked. ``factor`` 1 searches
    exactly, more prunes harder where a sample of the queries still finds its neighbours. Returns ``query_id, rank, vec_id, score``, nearest first, ties to
    the smaller id; a query's own id is no candidate.

    Vectors that are null, empty or zero or hold a null or non-finite component take no part, and
    only vectors of the same length are compared. Any number of equal vectors may occur.
    """
    value = F.col(vector).cast("array<double>")
    # The comparison with infinity is false for NaN too, as Spark holds NaN for the largest number.
    fine = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector"), is_query.alias("asks")).where(
        F.coalesce(fine, F.lit(False)) & F.col(vec_id).isNotNull()
    )
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = 1 + counts[0] // shard_rows, 1 + counts[1] // block_queries
    held = rows.select(
        "id", "vector", F.lit(False).alias("asks"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"),
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    asked = rows.where("asks").select(
        "id", "vector", "asks", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
    )
    found = (
        held.unionByName(asked)
        .select("*", F.size("vector").alias("length"))
        .groupBy("shard", "block", "length")
        .applyInArrow(_search(k, factor), "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
