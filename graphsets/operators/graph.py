"""Graphs as pairs of DataFrames, and the neighbourhood operators on them.

An edge table is any DataFrame with ``src`` and ``dst`` BIGINT columns; a
vertex table has ``id`` BIGINT and ``state`` INT. Both may carry extra
*key* columns (for example a file path or a labelling run): every operator
takes ``keys`` and then works on many independent graphs in one job,
treating rows with different keys as different graphs.

Edges are stored as given — directed, with repeats and self-loops — and
treated as undirected: every neighbour rule applies in both directions.

Vertex states: 0 undecided (or unlabelled), 1 member of the set, -1
excluded because a neighbour is a member.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsets.operators.skew import endpoint_join

UNDECIDED = 0
MEMBER = 1
EXCLUDED = -1


@dataclass(frozen=True)
class Graph:
    """A vertex table ``(keys..., id, state)`` and an edge table ``(keys..., src, dst)``."""

    vertices: DataFrame
    edges: DataFrame
    keys: tuple[str, ...] = ()


def endpoints(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Distinct vertex ids ``(keys..., id)`` that appear as ``src`` or ``dst``."""
    keys = list(keys)
    return edges.select(*keys, F.explode(F.array("src", "dst")).alias("id")).distinct()


def from_edges(edges: DataFrame, keys: Sequence[str] = ()) -> Graph:
    """Graph whose vertices are the distinct endpoints of ``edges``, all undecided."""
    keys = tuple(keys)
    vertices = endpoints(edges, keys).withColumn("state", F.lit(UNDECIDED))
    return Graph(vertices, edges.select(*keys, "src", "dst"), keys)


def resolve_labels(labels: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per ``(keys..., id)`` from raw label rows.

    Identical repeated rows count once and a null state counts as 0. An id
    given two or more different states gets state 0 and ``conflict`` true.
    Output: ``(keys..., id, state INT, conflict BOOLEAN)``.
    """
    keys = list(keys)
    state = F.coalesce(F.col("state").cast("int"), F.lit(UNDECIDED))
    grouped = labels.select(*keys, "id", state.alias("state")).groupBy(*keys, "id")
    agg = grouped.agg(F.min("state").alias("lo"), F.max("state").alias("hi"))
    conflict = F.col("lo") != F.col("hi")
    return agg.select(
        *keys,
        "id",
        F.when(conflict, F.lit(UNDECIDED)).otherwise(F.col("lo")).cast("int").alias("state"),
        conflict.alias("conflict"),
    )


def from_labels(labels: DataFrame, edges: DataFrame, keys: Sequence[str] = ()) -> Graph:
    """Graph whose vertices are the labelled ids plus every edge endpoint.

    Labels are resolved with :func:`resolve_labels`; endpoints without a
    label get state 0. When ``keys`` are given, each key's labelling is
    laid over the same key's edges. The vertex table keeps the ``conflict``
    flag.
    """
    keys = tuple(keys)
    resolved = resolve_labels(labels, keys)
    ends = endpoints(edges, keys)
    vertices = resolved.join(ends, [*keys, "id"], "full").select(
        *keys,
        "id",
        F.coalesce("state", F.lit(UNDECIDED)).cast("int").alias("state"),
        F.coalesce("conflict", F.lit(False)).alias("conflict"),
    )
    return Graph(vertices, edges.select(*keys, "src", "dst"), keys)


def undirected_edges(edges: DataFrame, keys: Sequence[str] = (), with_rows: bool = False) -> DataFrame:
    """Distinct unordered pairs of different vertices, stored once with ``src < dst``.

    Self-loops are dropped; repeated and reversed rows collapse. With
    ``with_rows`` a ``rows`` column counts the input rows joining the pair.
    """
    keys = list(keys)
    pairs = edges.where(F.col("src") != F.col("dst")).select(
        *keys, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    if with_rows:
        return pairs.groupBy(*keys, "src", "dst").agg(F.count(F.lit(1)).alias("rows"))
    return pairs.distinct()


def triplets(g: Graph, attrs: Sequence[str] = ("state",), hot: DataFrame | None = None) -> DataFrame:
    """Each stored edge with both endpoints' attributes.

    Output: ``(keys..., src, dst, src_<attr>..., dst_<attr>...)``. One row
    per edge row, repeats included; the vertex table must hold one row per
    ``(keys..., id)``.
    """
    keys = list(g.keys)
    vert = g.vertices.select(*keys, "id", *attrs)
    src_side = vert.select(*keys, "id", *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst_side = vert.select(*keys, "id", *[F.col(a).alias(f"dst_{a}") for a in attrs])
    out = endpoint_join(g.edges, "src", src_side, "inner", hot, keys)
    return endpoint_join(out, "dst", dst_side, "inner", hot, keys)


def degrees(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Edge ends per vertex ``(keys..., id, degree)``.

    Repeats count, a self-loop counts twice, and vertices on no edge have
    no row. The count is pre-aggregated per partition before the shuffle.
    """
    keys = list(keys)
    ends = edges.select(*keys, F.explode(F.array("src", "dst")).alias("id"))
    return ends.groupBy(*keys, "id").agg(F.count(F.lit(1)).alias("degree"))


def isolated_vertices(g: Graph) -> DataFrame:
    """Vertices of ``g`` that lie on no edge, self-loops included as edges."""
    keys = list(g.keys)
    return g.vertices.join(endpoints(g.edges, keys), [*keys, "id"], "left_anti")


def neighbor_pairs(edges: DataFrame, keys: Sequence[str] = (), loops: bool = False) -> DataFrame:
    """Both directions of every edge as ``(keys..., id, nbr)``, repeats kept."""
    keys = list(keys)
    e = edges if loops else edges.where(F.col("src") != F.col("dst"))
    # Exploded, not a union of both directions, so that the edges are worked out once.
    seen = [F.struct(F.col(a).alias("id"), F.col(b).alias("nbr")) for a, b in (("src", "dst"), ("dst", "src"))]
    return e.select(*keys, F.inline(F.array(*seen)))


def aggregate_neighbors(
    g: Graph,
    *aggs: Column,
    where: Column | None = None,
    attrs: Sequence[str] = ("state",),
    loops: bool = False,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Per-vertex aggregates over neighbours, as message passing along edges.

    Each edge is seen from both ends; the receiving vertex's attributes are
    ``self_<attr>`` and the sender's ``nbr_<attr>``, with ``nbr_id`` the
    sender. ``where`` filters messages, ``aggs`` merge them per vertex.
    Vertices that receive nothing have no row. Self-loops are skipped unless
    ``loops``; repeated edges send repeated messages.
    """
    keys = list(g.keys)
    edges = g.edges if loops else g.edges.where(F.col("src") != F.col("dst"))
    # Both ends are looked up before an edge becomes two messages: half the rows to join.
    known = triplets(Graph(g.vertices, edges, g.keys), attrs, hot)

    def message(to: str, sender: str) -> Column:
        ends = [F.col(to).alias("self_id"), F.col(sender).alias("nbr_id")]
        told = [F.col(f"{end}_{a}").alias(f"{name}_{a}") for end, name in ((to, "self"), (sender, "nbr")) for a in attrs]
        return F.struct(*ends, *told)

    msgs = known.select(*keys, F.inline(F.array(message("src", "dst"), message("dst", "src"))))
    if where is not None:
        msgs = msgs.where(where)
    return msgs.groupBy(*keys, F.col("self_id").alias("id")).agg(*aggs)


def apply_decisions(g: Graph, decisions: DataFrame) -> DataFrame:
    """Merge proposed states into undecided vertices; decided vertices keep theirs.

    ``decisions`` holds ``(keys..., id, state)``, at most one row per id;
    proposals for ids outside the graph are ignored. Output:
    ``(keys..., id, state, changed)``.
    """
    keys = list(g.keys)
    proposed = decisions.select(*keys, "id", F.col("state").cast("int").alias("proposed"))
    merged = g.vertices.select(*keys, "id", F.col("state").alias("base")).join(proposed, [*keys, "id"], "left")
    state = F.when((F.col("base") == UNDECIDED) & F.col("proposed").isNotNull(), F.col("proposed")).otherwise(
        F.col("base")
    )
    return merged.select(
        *keys,
        "id",
        state.cast("int").alias("state"),
        (state != F.col("base")).alias("changed"),
    )
