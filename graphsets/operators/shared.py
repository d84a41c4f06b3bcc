"""Checking and repairing many labellings of one graph in one pass over its edges.

Up to 64 labellings of a graph share one row per vertex: each has a *slot*,
one bit of a BIGINT, and a column such as ``members`` says with its bits in
which labellings the vertex is a member. Edges are joined to such rows once,
whatever the number of labellings, and bitwise operators then treat all of
them together. Only the rows of a finding are taken apart again. More than
64 labellings are worked off in batches, with one pass for each.

With ``keys``, every key value is a graph of its own with its own labellings
(for example one per file); without, all labellings share one edge table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphsets.functions.priority import beats, priority
from graphsets.operators.graph import EXCLUDED, MEMBER, neighbor_pairs
from graphsets.operators.mis import DEFAULT_SEED, maximal_independent_set
from graphsets.operators.skew import endpoint_join
from graphsets.operators.verify import verdict_columns
from graphsets.sources.workspace import fresh_dir, join_path

SLOTS = 64


def _no_bits() -> Column:
    return F.lit(0).cast("long")


def slots(labellings: DataFrame, keys: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Batches of at most 64 labellings per graph, each row with its ``slot``, a BIGINT of one bit.

    ``labellings`` holds distinct rows of the keys and the columns that name a labelling.
    """
    keys = list(keys)
    names = [c for c in labellings.columns if c not in keys]
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(*names)) - 1
    path = join_path(fresh_dir(labellings.sparkSession, "staging"), "slots")
    labellings.withColumn("number", number).write.parquet(path)
    numbered = labellings.sparkSession.read.parquet(path)
    last = numbered.agg(F.max("number")).first()[0] or 0
    for batch in range(1 + last // SLOTS):  # one batch even without labellings
        slot = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("number") % SLOTS)
        yield numbered.where(F.floor(F.col("number") / SLOTS) == batch).withColumn("slot", slot).drop("number")


def bits(slot: str, where: Column) -> Column:
    """Aggregate: the slots of the rows for which ``where`` holds."""
    return F.coalesce(F.bit_or(F.when(where, F.col(slot))), _no_bits())


def neighbour_bits(edges: DataFrame, vertices: DataFrame, keys: Sequence[str] = (), hot: DataFrame | None = None) -> DataFrame:
    """The union of the ``bits`` of each vertex's neighbours: ``(keys..., id, near)``.

    ``vertices`` holds ``(keys..., id, bits)``. A self-loop makes no vertex its own neighbour, and
    a vertex without such neighbours has no row. Unions are built per task before the shuffle.
    """
    keys = list(keys)
    some = vertices.where(F.col("bits") != 0).select(*keys, "id", "bits")
    told = endpoint_join(neighbor_pairs(edges, keys), "nbr", some, "inner", hot, keys)
    return told.groupBy(*keys, "id").agg(F.bit_or("bits").alias("near"))


def common_edges(edges: DataFrame, vertices: DataFrame, keys: Sequence[str] = (), hot: DataFrame | None = None) -> DataFrame:
    """The distinct pairs of different vertices that share any of their ``bits``: ``(keys..., src, dst, bits)``."""
    keys = list(keys)
    some = vertices.where(F.col("bits") != 0).select(*keys, "id", "bits")
    proper = edges.where(F.col("src") != F.col("dst")).select(
        *keys, F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    )
    both = endpoint_join(proper, "src", some, "inner", hot, keys)
    both = endpoint_join(both, "dst", some.withColumnRenamed("bits", "other"), "inner", hot, keys)
    shared = F.col("bits").bitwiseAND(F.col("other"))
    return both.where(shared != 0).select(*keys, "src", "dst", shared.alias("bits")).distinct()


def per_labelling(rows: DataFrame, slot_rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row for each row and each labelling in its ``bits``, with the labelling's columns instead of the bits."""
    each = F.transform(F.sequence(F.lit(0), F.lit(SLOTS - 1)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    own = F.filter(each, lambda slot: slot.bitwiseAND(F.col("bits")) != 0)
    return rows.withColumn("slot", F.explode(own)).join(slot_rows, [*keys, "slot"]).drop("bits", "slot")


class PackedLabellings:
    """A batch of labellings of each graph, and what an edge table says about them.

    ``states`` holds one resolved row per labelling and id (see
    :func:`graphsets.operators.graph.resolve_labels`), ``slot_rows`` comes from :func:`slots`.
    """

    def __init__(self, states: DataFrame, slot_rows: DataFrame, edges: DataFrame, keys: Sequence[str], hot: DataFrame | None, ignore_self_loops: bool = False):
        self.keys, self.edges, self.hot, self.slot_rows = list(keys), edges, hot, slot_rows
        names = [c for c in slot_rows.columns if c != "slot"]
        conflict = F.col("conflict") if "conflict" in states.columns else F.lit(False)
        labelled = states.join(slot_rows, names).groupBy(*self.keys, "id").agg(
            bits("slot", F.col("state") == MEMBER).alias("members"),
            bits("slot", F.col("state") == EXCLUDED).alias("outsiders"),
            bits("slot", conflict).alias("conflicts"),
            F.bit_or("slot").alias("labelled"),
        )
        loop = F.col("src") == F.col("dst")
        ends = edges.select(*self.keys, F.explode(F.array("src", "dst")).alias("id"), loop.alias("loop")).groupBy(*self.keys, "id").agg(
            F.bool_or("loop").alias("loop"), F.bool_and("loop").alias("only_loops")
        )
        on_edge = F.coalesce(~F.col("only_loops") if ignore_self_loops else F.col("loop").isNotNull(), F.lit(False))
        loop = F.lit(False) if ignore_self_loops else F.coalesce("loop", F.lit(False))
        vertices = labelled.join(ends, [*self.keys, "id"], "full").select(
            *self.keys,
            "id",
            *[F.coalesce(c, _no_bits()).alias(c) for c in ("members", "outsiders", "conflicts")],
            # Endpoints are vertices of every labelling, other ids only of those that label them.
            F.when(F.col("loop").isNotNull(), F.lit(-1).cast("long")).otherwise(F.col("labelled")).alias("present"),
            on_edge.alias("on_edge"),
            loop.alias("loop"),
        )
        path = join_path(fresh_dir(edges.sparkSession, "staging"), "vertices")
        vertices.write.parquet(path)
        self.vertices = edges.sparkSession.read.schema(vertices.schema).parquet(path)

    def adjacent(self) -> DataFrame:
        """The distinct edges between two members, with the labellings concerned: ``(keys..., src, dst, bits)``."""
        members = self.vertices.select(*self.keys, "id", F.col("members").alias("bits"))
        return common_edges(self.edges, members, self.keys, self.hot)

    def findings(self) -> DataFrame:
        """Each vertex with the labellings in which it has each fault.

        ``(keys..., id, self_loop, uncovered, isolated, unlabelled, conflict)``, all but the id as bits.
        """
        members = self.vertices.select(*self.keys, "id", F.col("members").alias("bits"))
        near = neighbour_bits(self.edges, members, self.keys, self.hot)
        seen = self.vertices.join(near, [*self.keys, "id"], "left")
        lacking = F.col("outsiders").bitwiseAND(F.bitwise_not(F.coalesce("near", _no_bits())))
        decided = F.col("members").bitwiseOR(F.col("outsiders"))
        return seen.select(
            *self.keys,
            "id",
            F.when(F.col("loop"), F.col("members")).otherwise(_no_bits()).alias("self_loop"),
            F.when(F.col("on_edge"), lacking).otherwise(_no_bits()).alias("uncovered"),
            F.when(F.col("on_edge"), _no_bits()).otherwise(lacking).alias("isolated"),
            F.col("present").bitwiseAND(F.bitwise_not(decided)).alias("unlabelled"),
            F.col("conflicts").alias("conflict"),
        )


FAULTS = ["adjacent", "self_loop", "uncovered", "isolated", "unlabelled", "conflict"]


def verify_labellings(
    states: DataFrame,
    edges: DataFrame,
    labellings: DataFrame,
    keys: Sequence[str] = (),
    require_complete: bool = False,
    ignore_self_loops: bool = False,
    hot: DataFrame | None = None,
) -> DataFrame:
    """One verdict row for each row of ``labellings``, even if it has no label.

    Counts, reasons and options are those of :func:`graphsets.operators.verify.verify_mis`, but the
    edges are read once for all labellings of a graph. ``edges`` holds ``(keys..., src, dst)``.
    """
    keys = list(keys)
    faults = []
    for slot_rows in slots(labellings, keys):
        packed = PackedLabellings(states, slot_rows, edges, keys, hot, ignore_self_loops)
        pairs = packed.adjacent().withColumnRenamed("bits", "adjacent")
        found = packed.findings().unionByName(pairs.drop("src", "dst"), allowMissingColumns=True)
        # Few different sets of labellings have the same faults, so counting those first leaves few rows.
        patterns = found.fillna(0, FAULTS).groupBy(*keys, *FAULTS).agg(F.count("*").alias("n"))
        any_fault = reduce(Column.bitwiseOR, map(F.col, FAULTS))
        # A fault is told apart from the others by its own bits, which are kept beside the exploded ones.
        rows = per_labelling(patterns.withColumn("bits", any_fault), slot_rows.withColumn("own", F.col("slot")), keys)
        counts = [F.sum(F.when(F.col(f).bitwiseAND(F.col("own")) != 0, F.col("n"))).alias(f"n_{f}") for f in FAULTS]
        faults.append(rows.groupBy(*labellings.columns).agg(*counts))
    counts = labellings.join(reduce(DataFrame.unionByName, faults), labellings.columns, "left").fillna(0, [f"n_{f}" for f in FAULTS])
    return counts.select(*labellings.columns, *verdict_columns(require_complete))


def repair_labellings(
    states: DataFrame,
    edges: DataFrame,
    labellings: DataFrame,
    seed: int = DEFAULT_SEED,
    hasher: str = "md5",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Turn every labelling of a graph into a maximal independent set that keeps what it can of the old one.

    A vertex is a member exactly when no neighbour ranking above it is one. Old members rank above
    all others, and each group is ranked by the seeded priority of round 1, then by id. So an old
    member stays unless it has an old member as neighbour, and repairing twice changes nothing.

    Most vertices follow from two looks at the edges for all labellings together: old members
    without old members around stay, and their neighbours are no members. Only the edges between
    the rest are taken apart by labelling and go through rounds with that ranking.

    Returns ``(labellings' columns..., id, state, changed)`` for each labelling and each of its
    labelled ids and all endpoints; ``changed`` says that the state differs from the old one.
    """
    names = labellings.columns
    spark = edges.sparkSession
    parts = []
    for slot_rows in slots(labellings):
        vertices = PackedLabellings(states, slot_rows, edges, [], hot).vertices.select("id", "members", "outsiders", "present")
        near = neighbour_bits(edges, vertices.withColumnRenamed("members", "bits"), hot=hot)
        kept = F.col("members").bitwiseAND(F.bitwise_not(F.coalesce("near", _no_bits())))
        path = fresh_dir(spark, "repair")
        vertices.join(near, "id", "left").select("*", kept.alias("kept")).drop("near").write.parquet(join_path(path, "kept"))
        vertices = spark.read.parquet(join_path(path, "kept"))
        near = neighbour_bits(edges, vertices.select("id", F.col("kept").alias("bits")), hot=hot)
        present, beside = F.col("present"), F.coalesce("near", _no_bits())
        vertices.join(near, "id", "left").select(
            "id", "members", "outsiders", "kept", beside.bitwiseAND(present).alias("covered"),
            present.bitwiseAND(F.bitwise_not(beside.bitwiseOR(F.col("kept")))).alias("open"),
        ).write.parquet(join_path(path, "covered"))
        vertices = spark.read.parquet(join_path(path, "covered"))

        # The rest, with the old state of each vertex.
        opened = per_labelling(
            vertices.where(F.col("open") != 0).select("id", "members", "outsiders", F.col("open").alias("bits")),
            slot_rows.withColumn("own", F.col("slot")),
        )
        old = F.when(F.col("members").bitwiseAND(F.col("own")) != 0, MEMBER).when(F.col("outsiders").bitwiseAND(F.col("own")) != 0, EXCLUDED)
        opened = opened.select(*names, "id", F.coalesce(old, F.lit(0)).alias("old"))
        between = common_edges(edges, vertices.select("id", F.col("open").alias("bits")), hot=hot)
        claims = vertices.select("id", F.col("open").bitwiseAND(F.col("members")).alias("bits")).where(F.col("bits") != 0)
        for end in ("src", "dst"):
            between = endpoint_join(between, end, claims.withColumnRenamed("bits", f"{end}_claims"), "left", hot)
        between = per_labelling(between, slot_rows.withColumn("own", F.col("slot")))
        claimed = {end: F.coalesce(F.col(f"{end}_claims").bitwiseAND(F.col("own")) != 0, F.lit(False)) for end in ("src", "dst")}
        p_src, p_dst = [priority(F.col(end), seed, 1, hasher) for end in ("src", "dst")]
        above = F.when(claimed["src"] == claimed["dst"], beats(p_src, F.col("src"), p_dst, F.col("dst"))).otherwise(claimed["src"])
        ranked = between.select(
            *names, F.when(above, F.col("src")).otherwise(F.col("dst")).alias("src"), F.when(above, F.col("dst")).otherwise(F.col("src")).alias("dst")
        )
        decided = maximal_independent_set(ranked, opened, keys=names, ranked=True).labels.join(opened, [*names, "id"])
        parts.append(decided.select(*names, "id", "state", (F.col("state") != F.col("old")).alias("changed")))
        for column, state, changed in (("kept", MEMBER, False), ("covered", EXCLUDED, False), ("covered", EXCLUDED, True)):
            own = F.col(column)
            if state == EXCLUDED:
                own = own.bitwiseAND(F.bitwise_not(F.col("outsiders")) if changed else F.col("outsiders"))
            rows = per_labelling(vertices.select("id", own.alias("bits")), slot_rows)
            parts.append(rows.select(*names, "id", F.lit(state).alias("state"), F.lit(changed).alias("changed")))
    return reduce(DataFrame.unionByName, parts)
