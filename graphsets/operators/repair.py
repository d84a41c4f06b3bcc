"""Repairing a stored maximal independent set after new edges arrive.

Given a labelling that is a maximal independent set of the old edges, and
the newly arrived edges, the repair touches only the neighbourhood of the
new edges instead of recomputing the whole set:

1. A new edge joining two members is a conflict; its lower-ranked end
   (by the round-0 priority) is demoted. Members that lose no conflict stay,
   and they are independent, since old edges joined no two members.
2. The *candidates* are the demoted members, the vertices first seen on a
   new edge, and the non-members next to a demoted member (their cover may
   be gone). All other vertices keep their state: a kept member stays, and
   a non-member not next to a demoted member keeps its member neighbour.
3. A candidate with a kept member neighbour becomes -1. The rest are
   undecided and get the seeded rounds on the subgraph between them; none
   of them has a member neighbour outside, so the union stays independent,
   and every vertex ends up a member or next to one.

Each step looks up the states or the neighbours of a few vertices, so with
tables stored by bucket of the id (see :mod:`graphsets.sources.buckets`) the
untouched part of the graph is not even read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphsets.functions.priority import beats, priority
from graphsets.operators.graph import EXCLUDED, MEMBER, endpoints, neighbor_pairs, undirected_edges
from graphsets.operators.mis import DEFAULT_SEED, maximal_independent_set
from graphsets.sources.workspace import fresh_dir, join_path

#: Gives the stored rows of the ids in a table with an ``id`` column.
Lookup = Callable[[DataFrame], DataFrame]


def repair_around(
    states_of: Lookup,
    neighbours_of: Lookup,
    new_edges: DataFrame,
    *,
    seed=DEFAULT_SEED,
    hasher: str = "md5",
    base_round: int = 0,
    state_dir: str | None = None,
) -> DataFrame:
    """The vertices whose state must be decided anew after ``new_edges``: ``(id, state, decided_round)``.

    ``states_of`` gives ``(id, state)`` rows of a maximal independent set of the old edges, and
    ``neighbours_of`` gives ``(id, nbr)`` rows, for old edges in both directions. Rounds are
    counted from ``base_round``, which itself stands for vertices that a kept member excludes.
    """
    spark = new_edges.sparkSession
    work = state_dir or fresh_dir(spark, "repair")

    def stage(df: DataFrame, name: str) -> DataFrame:
        # The changed vertex sets are small; writing them keeps each later
        # plan short instead of re-deriving them through chains of joins.
        path = join_path(work, "stage", name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    arrived = neighbor_pairs(new_edges.select("src", "dst"))

    def all_neighbours(ids: DataFrame) -> DataFrame:
        return neighbours_of(ids).select("id", "nbr").unionByName(arrived.join(ids, "id", "left_semi"))

    # 1. conflicts on new edges; the lower-ranked end is demoted
    ends = stage(endpoints(new_edges), "ends")
    known = stage(states_of(ends).select("id", "state"), "known")
    members = known.where(F.col("state") == MEMBER).select("id")
    both = undirected_edges(new_edges)
    for end in ("src", "dst"):
        both = both.join(members.withColumnRenamed("id", end), end, "left_semi")
    p_src = priority(F.col("src"), seed, 0, hasher)
    p_dst = priority(F.col("dst"), seed, 0, hasher)
    loser = F.when(beats(p_src, F.col("src"), p_dst, F.col("dst")), F.col("dst")).otherwise(F.col("src"))
    demoted = stage(both.select(loser.alias("id")).distinct(), "demoted")

    # 2. candidates: demoted members, new vertices, non-members next to a demoted member
    beside = stage(all_neighbours(demoted).select(F.col("nbr").alias("id")).distinct(), "beside")
    unsure = states_of(beside).where(F.col("state") == EXCLUDED).select("id")
    fresh = ends.join(known, "id", "left_anti")
    candidates = stage(demoted.unionByName(fresh).unionByName(unsure).distinct(), "candidates")

    # 3. covered candidates become -1; the others are decided by seeded rounds among themselves
    around = stage(all_neighbours(candidates), "around")
    nearby = stage(around.select(F.col("nbr").alias("id")).distinct(), "nearby")
    kept = states_of(nearby).where(F.col("state") == MEMBER).join(demoted, "id", "left_anti").select(F.col("id").alias("nbr"))
    covered = stage(around.join(kept, "nbr", "left_semi").select("id").distinct(), "covered")
    open_ids = stage(candidates.join(covered, "id", "left_anti"), "open")
    between = around.join(open_ids, "id", "left_semi").join(open_ids.withColumnRenamed("id", "nbr"), "nbr", "left_semi")
    rerun = maximal_independent_set(
        between.select(F.col("id").alias("src"), F.col("nbr").alias("dst")),
        open_ids,
        seed=seed,
        hasher=hasher,
        state_dir=join_path(work, "rounds"),
    )
    at = F.lit(base_round).cast("int")
    decided = rerun.labels.select("id", "state", (F.col("decided_round") + at).cast("int").alias("decided_round"))
    return decided.unionByName(covered.select("id", F.lit(EXCLUDED).cast("int").alias("state"), at.alias("decided_round")))


def repair_mis(
    labels: DataFrame,
    old_edges: DataFrame,
    new_edges: DataFrame,
    *,
    seed=DEFAULT_SEED,
    hasher: str = "md5",
    state_dir: str | None = None,
) -> DataFrame:
    """Repair ``labels`` (a maximal independent set of ``old_edges``) for ``old_edges ∪ new_edges``.

    ``labels`` holds ``(id, state, decided_round)`` with states 1 and -1.
    Returns every vertex of the combined graph as ``(id, state,
    decided_round, repaired)``: ``repaired`` marks the vertices this repair
    decided; their ``decided_round`` continues after the largest stored one.
    """
    old = neighbor_pairs(old_edges.select("src", "dst"))
    changed = repair_around(
        lambda ids: labels.join(ids, "id", "left_semi"),
        lambda ids: old.join(ids, "id", "left_semi"),
        new_edges,
        seed=seed,
        hasher=hasher,
        base_round=labels.agg(F.coalesce(F.max("decided_round"), F.lit(0))).first()[0],
        state_dir=state_dir,
    )
    untouched = labels.select("id", F.col("state").cast("int"), F.col("decided_round").cast("int")).join(
        changed.select("id"), "id", "left_anti"
    )
    return untouched.withColumn("repaired", F.lit(False)).unionByName(changed.withColumn("repaired", F.lit(True)))
