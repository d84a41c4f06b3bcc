"""Checking whether a labelling is a maximal independent set.

A labelling gives vertices state 1 (member) or -1 (non-member); any other
state, and any graph vertex without a label, is *unlabelled*. It is an
independent set when no edge joins two members, and maximal when every
non-member has a member neighbour.

Violations are returned as rows, not just counted:

* independence: distinct unordered pairs of different members joined by an
  edge (``kind = 'adjacent'``), and members with a self-loop
  (``kind = 'self_loop'``, ``src = dst``);
* maximality: non-members with no member neighbour, either on no edge at
  all (``kind = 'isolated'``) or on some edge (``kind = 'uncovered'``). A
  self-loop never makes a vertex its own neighbour.

Everything is keyed: with ``keys`` the labels and the edges hold many
graphs with one labelling each, checked in one job. Many labellings of one
graph are checked by :mod:`graphsets.operators.shared`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsets.operators.graph import EXCLUDED, MEMBER, endpoints, neighbor_pairs, undirected_edges
from graphsets.operators.skew import endpoint_join
from graphsets.sources.workspace import fresh_dir, join_path

_SINGLE = "__graph"


def independence_violations(
    states: DataFrame,
    edges: DataFrame,
    keys: Sequence[str] = (),
    ignore_self_loops: bool = False,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Edges with members at both ends: ``(keys..., src, dst, kind)``.

    ``states`` holds one resolved row per ``(keys..., id)`` with ``state``.
    Repeated and reversed edges give one row, with ``src < dst``.
    """
    keys = list(keys)
    members = states.where(F.col("state") == MEMBER).select(*keys, "id")
    pairs = undirected_edges(edges, keys)
    both = endpoint_join(pairs, "src", members, "inner", hot, keys)
    both = endpoint_join(both, "dst", members, "left_semi", hot, keys)
    adjacent = both.select(*keys, "src", "dst", F.lit("adjacent").alias("kind"))
    if ignore_self_loops:
        return adjacent
    loops = edges.where(F.col("src") == F.col("dst")).select(*keys, F.col("src").alias("id")).distinct()
    looped = members.join(loops, [*keys, "id"], "left_semi")
    self_loop = looped.select(*keys, F.col("id").alias("src"), F.col("id").alias("dst"), F.lit("self_loop").alias("kind"))
    return adjacent.unionByName(self_loop)


def covered_vertices(
    states: DataFrame,
    edges: DataFrame,
    keys: Sequence[str] = (),
    hot: DataFrame | None = None,
) -> DataFrame:
    """Distinct vertices with a member neighbour other than themselves: ``(keys..., id)``."""
    keys = list(keys)
    members = states.where(F.col("state") == MEMBER).select(*keys, "id")
    touched = endpoint_join(neighbor_pairs(edges, keys), "nbr", members, "inner", hot, keys)
    return touched.select(*keys, "id").distinct()


def maximality_violations(
    states: DataFrame,
    edges: DataFrame,
    keys: Sequence[str] = (),
    ignore_self_loops: bool = False,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Non-members without a member neighbour: ``(keys..., id, kind)``.

    ``kind`` is ``isolated`` for a vertex on no edge and ``uncovered``
    otherwise. With ``ignore_self_loops`` a vertex whose only edges are
    self-loops counts as isolated.
    """
    keys = list(keys)
    used = edges.where(F.col("src") != F.col("dst")) if ignore_self_loops else edges
    on_edge = endpoints(used, keys).withColumn("on_edge", F.lit(True))
    outsiders = states.where(F.col("state") == EXCLUDED).select(*keys, "id")
    lacking = outsiders.join(covered_vertices(states, edges, keys, hot), [*keys, "id"], "left_anti")
    flagged = lacking.join(on_edge, [*keys, "id"], "left")
    return flagged.select(
        *keys,
        "id",
        F.when(F.col("on_edge").isNull(), F.lit("isolated")).otherwise(F.lit("uncovered")).alias("kind"),
    )


def verdict_columns(require_complete: bool = False) -> list[Column]:
    """``is_mis`` and ``reason`` from the counts ``n_adjacent``, ``n_self_loop``, ``n_uncovered``,
    ``n_isolated``, ``n_unlabelled`` and ``n_conflict``, and those counts."""
    reason = (
        F.when((F.col("n_adjacent") + F.col("n_self_loop")) > 0, F.lit("independence"))
        .when((F.col("n_uncovered") + F.col("n_isolated")) > 0, F.lit("maximality"))
        .when(F.lit(require_complete) & (F.col("n_unlabelled") > 0), F.lit("incomplete"))
        .otherwise(F.lit("ok"))
    )
    counts = ["n_adjacent", "n_self_loop", "n_uncovered", "n_isolated", "n_unlabelled", "n_conflict"]
    return [(reason == "ok").alias("is_mis"), reason.alias("reason"), *[F.col(c).cast("long").alias(c) for c in counts]]


def verify_mis(
    states: DataFrame,
    edges: DataFrame,
    keys: Sequence[str] = (),
    subjects: DataFrame | None = None,
    require_complete: bool = False,
    ignore_self_loops: bool = False,
    hot: DataFrame | None = None,
) -> DataFrame:
    """One verdict row per labelling.

    ``states`` holds one resolved row per ``(keys..., id)`` with ``state``
    and optionally ``conflict`` (see
    :func:`graphsets.operators.graph.resolve_labels`). Vertices are the
    labelled ids plus every edge endpoint; endpoints without a label are
    unlabelled. ``subjects`` lists the labellings to report
    (``keys...``; defaults to the distinct keys of ``states``), so a
    labelling without rows still gets a verdict.

    Output: ``(keys..., is_mis, reason, n_adjacent, n_self_loop,
    n_uncovered, n_isolated, n_unlabelled, n_conflict)``. ``reason`` is the
    first that applies of ``independence``, ``maximality``, ``incomplete``
    (only with ``require_complete``) and ``ok``; ``is_mis`` is true when it
    is ``ok``. With ``ignore_self_loops`` self-loop rows are ignored
    entirely, though their vertices still count as vertices.
    """
    spark = states.sparkSession
    keys = list(keys)
    single = not keys
    if single:
        keys = [_SINGLE]
        states = states.withColumn(_SINGLE, F.lit(0))
        edges = edges.withColumn(_SINGLE, F.lit(0))
        subjects = spark.range(1).select(F.lit(0).alias(_SINGLE))
    elif subjects is None:
        subjects = states.select(*keys).distinct()
    if "conflict" not in states.columns:
        states = states.withColumn("conflict", F.lit(False))

    # Each edge is joined to the members at both of its ends once, and stored: what it says about its
    # vertices and which pairs of members it joins are then two readings of a plain table.
    members = states.where(F.col("state") == MEMBER).select(*keys, "id")
    tagged = edges.select(*keys, "src", "dst")
    for end in ("src", "dst"):
        tagged = endpoint_join(tagged, end, members.withColumn(f"{end}_in", F.lit(True)), "left", hot, keys)
    tagged = tagged.fillna(False, ["src_in", "dst_in"])
    path = join_path(fresh_dir(spark, "staging"), "tagged_edges")
    tagged.write.parquet(path)
    tagged = spark.read.schema(tagged.schema).parquet(path)

    proper = F.coalesce(F.col("src") != F.col("dst"), F.lit(False))
    joined_members = tagged.where(F.col("src_in") & F.col("dst_in"))
    if ignore_self_loops:
        joined_members = joined_members.where(proper)
    pairs = joined_members.select(*keys, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    counts_pairs = pairs.groupBy(*keys).agg(
        F.count_if(proper).alias("n_adjacent"), F.count_if(~proper).alias("n_self_loop")
    )

    seen = [
        F.struct(
            F.col(end).alias("id"),
            F.col(f"{end}_in").alias("member"),
            (proper & F.col(f"{other}_in")).alias("covered"),
            proper.alias("proper"),
        )
        for end, other in (("src", "dst"), ("dst", "src"))
    ]
    # A member needs no neighbour and is never unlabelled, so its ends are not gathered.
    ends = tagged.select(*keys, F.inline(F.array(*seen))).where(~F.col("member")).groupBy(*keys, "id").agg(
        F.bool_or("covered").alias("covered"), F.bool_or("proper").alias("proper")
    )
    on_edge = F.coalesce(F.col("proper") if ignore_self_loops else F.col("proper").isNotNull(), F.lit(False))
    lacking = (F.col("state") == EXCLUDED) & ~F.coalesce("covered", F.lit(False))
    # An endpoint without a label has no state here.
    decided = F.coalesce(F.col("state").isin(MEMBER, EXCLUDED), F.lit(False))
    counts_vertices = states.select(*keys, "id", "state", "conflict").join(ends, [*keys, "id"], "full").groupBy(*keys).agg(
        F.count_if(lacking & on_edge).alias("n_uncovered"),
        F.count_if(lacking & ~on_edge).alias("n_isolated"),
        F.count_if(~decided).alias("n_unlabelled"),
        F.count_if("conflict").alias("n_conflict"),
    )
    counts = ["n_adjacent", "n_self_loop", "n_uncovered", "n_isolated", "n_unlabelled", "n_conflict"]
    found = subjects.join(counts_pairs, keys, "left").join(counts_vertices, keys, "left").fillna(0, counts)
    out = found.select(*keys, *verdict_columns(require_complete))
    return out.drop(_SINGLE) if single else out
