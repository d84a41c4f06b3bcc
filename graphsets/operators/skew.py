"""Joins of edge tables to vertex tables that stay balanced under hub skew.

Edge tables are joined to vertex tables on an endpoint column. In a social
graph one account can sit on a tenth or more of all edges, so a plain
shuffle join sends all of that account's edges to one task. These helpers
split the work by a *hot set*: the vertices whose degree is so high that
at most ``max_hot`` of them can exist. The edges of a hot endpoint are dealt
to ``SHARES`` shares, and its vertex row is copied to each of them. One
ordinary shuffle join on endpoint and share then has no heavy key, and the
edge table is worked out once, also when several such joins follow.

The hot set's size bound is proven, not estimated: with ``2 * |E|`` edge
ends in total, fewer than ``2 * |E| / threshold`` vertices can have degree
``threshold`` or more, and the threshold is chosen so that bound is at most
``max_hot``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from graphsets.sources.workspace import fresh_dir

MAX_HOT = 100_000
MIN_HOT_DEGREE = 10_000
SHARES = 64


def hot_threshold(edge_rows: int, max_hot: int = MAX_HOT, min_degree: int = MIN_HOT_DEGREE) -> int:
    """Smallest degree counted as hot so that at most ``max_hot`` vertices qualify."""
    return max(min_degree, -(-2 * edge_rows // max_hot), 1)


def hot_vertices(
    edges: DataFrame,
    keys: Sequence[str] = (),
    edge_rows: int | None = None,
    max_hot: int = MAX_HOT,
    min_degree: int = MIN_HOT_DEGREE,
) -> DataFrame | None:
    """Vertices ``(keys..., id)`` with degree at or above the hot threshold, or None.

    Degrees are computed with a partial (map-side) aggregation, so even a
    hub holding a third of all rows is pre-counted before the shuffle.
    Returns None when there is none. The hot set is written once under the
    work folder, so every join that uses it reads the small table instead of
    re-aggregating the edges.
    """
    keys = list(keys)
    if edge_rows is None:
        edge_rows = edges.count()
    threshold = hot_threshold(edge_rows, max_hot, min_degree)
    ends = edges.select(*keys, F.explode(F.array("src", "dst")).alias("id"))
    hot = (
        ends.groupBy(*keys, "id")
        .agg(F.count(F.lit(1)).alias("degree"))
        .where(F.col("degree") >= threshold)
        .select(*keys, "id")
    )
    spark = edges.sparkSession
    path = fresh_dir(spark, "hot")
    found = Observation()
    hot.observe(found, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    if not found.get["rows"]:
        return None
    return spark.read.schema(hot.schema).parquet(path)


def endpoint_join(
    edges: DataFrame,
    end: str,
    vertices: DataFrame,
    how: str,
    hot: DataFrame | None = None,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join ``edges[keys..., end]`` to ``vertices[keys..., id, ...]``.

    ``vertices`` must hold at most one row per ``(keys..., id)``. ``how`` is
    any of ``inner``, ``left``, ``left_semi`` or ``left_anti``. The vertex
    table's extra columns are added as they are; its ``id`` becomes ``end``.
    When ``hot`` is given, the edges of each hot endpoint are joined in
    shares, as described in the module docstring.
    """
    keys = list(keys)
    # The id comes first, so that rows are sorted by number and only then by keys, which may be long texts.
    on = [end, *keys]
    right = vertices.withColumnRenamed("id", end)

    def in_order(joined: DataFrame) -> DataFrame:
        return joined.select(*keys, end, *[c for c in joined.columns if c not in on]) if keys else joined

    if hot is None:
        return in_order(edges.join(right, on, how))
    # The hot set may be keyed more coarsely than the join (for example one
    # hot set for an edge table shared by several labellings).
    hot_on = [*[c for c in hot.columns if c != "id"], end]
    marked = F.broadcast(hot.withColumnRenamed("id", end).withColumn("__hot", F.lit(True)))
    own = F.pmod(F.xxhash64(*edges.columns), F.lit(SHARES)).cast("int")
    dealt = edges.join(marked, hot_on, "left").withColumn("__share", F.when(F.col("__hot"), own).otherwise(F.lit(0)))
    every = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(SHARES - 1))).otherwise(F.array(F.lit(0)))
    copied = right.join(marked, hot_on, "left").withColumn("__share", F.explode(every))
    return in_order(dealt.drop("__hot").join(copied.drop("__hot"), [*on, "__share"], how).drop("__share"))
