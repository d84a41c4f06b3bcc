"""Jobs that check, profile and store labellings of the follower graph.

``claimed_labels`` holds several labelling runs. Each run is checked
against the same follow rows in one pass: the edges are shared, and joined to
one row per account that says with its bits in which runs it is a member.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.operators import graph as G
from graphsets.operators import mis as M
from graphsets.operators import shared as S
from graphsets.operators import verify as V
from graphsets.operators.skew import hot_vertices
from graphsets.plans import tables
from graphsets.plans.follow_graph import LABEL_RUN, SEED
from graphsets.sources import lines as L
from graphsets.sources.workspace import join_path, work_dir

RUN = ["run_id"]


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, job)


def _inputs(spark: SparkSession, data_dir: str):
    edges = tables.follow_edges(spark, data_dir)
    labels = tables.claimed_labels(spark, data_dir)
    states = G.resolve_labels(labels, RUN)
    return edges, labels, states, hot_vertices(edges)


def independence_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, follow edges whose two ends are both members (self-loops included)."""
    edges, labels, states, hot = _inputs(spark, data_dir)
    found = []
    for slots in S.slots(labels.select(*RUN).distinct()):
        packed = S.PackedLabellings(states, slots, edges, [], hot)
        loops = packed.vertices.where("loop AND members != 0")
        kind = F.when(F.col("src") == F.col("dst"), F.lit("self_loop")).otherwise(F.lit("adjacent"))
        pairs = packed.adjacent().unionByName(loops.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.col("members").alias("bits")))
        found.append(S.per_labelling(pairs, slots).select("run_id", "src", "dst", kind.alias("kind")))
    return reduce(DataFrame.unionByName, found)


def maximality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, non-members with no member neighbour, ``isolated`` or ``uncovered``."""
    edges, labels, states, hot = _inputs(spark, data_dir)
    found = []
    for slots in S.slots(labels.select(*RUN).distinct()):
        faults = S.PackedLabellings(states, slots, edges, [], hot).findings()
        for kind in ("isolated", "uncovered"):
            rows = faults.where(F.col(kind) != 0).select("id", F.col(kind).alias("bits"))
            found.append(S.per_labelling(rows, slots).select("run_id", "id", F.lit(kind).alias("kind")))
    return reduce(DataFrame.unionByName, found)


def verify_claimed_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One verdict per run with violation counts, stored as a table (default checks)."""
    edges, labels, states, hot = _inputs(spark, data_dir)
    verdicts = S.verify_labellings(states, edges, labels.select(*RUN).distinct(), hot=hot)
    path = join_path(_out(spark, "verify_claimed_runs", out_dir), "verdicts")
    verdicts.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def verify_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict verdict per run: every vertex labelled 1 or -1, self-loops ignored."""
    edges, labels, states, hot = _inputs(spark, data_dir)
    verdicts = S.verify_labellings(
        states, edges, labels.select(*RUN).distinct(), require_complete=True, ignore_self_loops=True, hot=hot
    )
    return verdicts.drop("n_self_loop", "n_conflict")


def repair_claimed_runs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every run as a valid maximal independent set that keeps its undisputed members, stored as a table.

    Returns ``(run_id, id, state, changed)``; the stored table replaces the earlier one.
    """
    edges, labels, states, hot = _inputs(spark, data_dir)
    repaired = S.repair_labellings(states, edges, labels.select(*RUN).distinct(), seed=SEED, hot=hot)
    path = join_path(_out(spark, "repair_claimed_runs", out_dir), "labels")
    repaired.write.mode("overwrite").parquet(path)
    return spark.read.schema(repaired.schema).parquet(path)


def conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts a run labels more than one way (a null state counts as a value of its own)."""
    labels = tables.claimed_labels(spark, data_dir)
    per_state = labels.groupBy("run_id", "id", "state").agg(F.count(F.lit(1)).alias("n"))
    per_id = per_state.groupBy("run_id", "id").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_values"),
        F.array_sort(F.collect_list("state")).alias("states"),
        F.max(F.col("state").isNull()).alias("has_null"),
    )
    return per_id.where(F.col("n_values") >= 2).select(
        "run_id", "id", F.col("n_rows").cast("long"), F.col("states").cast("array<int>"), "has_null"
    )


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: rows, repeats, distinct ids, states claimed, endpoints left out, labels off the graph."""
    edges = tables.follow_edges(spark, data_dir)
    labels = tables.claimed_labels(spark, data_dir)
    ends = G.endpoints(edges)
    total_ends = ends.count()
    distinct_rows = labels.groupBy("run_id", "id", "state").agg(F.count(F.lit(1)).alias("n"))
    row_stats = distinct_rows.groupBy("run_id").agg(
        F.sum("n").alias("rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("duplicate_rows"),
        F.count_if(F.col("state") == G.MEMBER).alias("members"),
        F.count_if(F.col("state") == G.EXCLUDED).alias("non_members"),
        F.count_if(F.col("state").isNotNull() & ~F.col("state").isin(G.MEMBER, G.EXCLUDED)).alias("other_states"),
        F.count_if(F.col("state").isNull()).alias("null_states"),
    )
    ids = labels.select("run_id", "id").distinct()
    on_graph = ids.join(ends.withColumn("on_graph", F.lit(True)), "id", "left")
    id_stats = on_graph.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("labelled_ids"),
        F.count_if(F.col("on_graph").isNotNull()).alias("labelled_endpoints"),
        F.count_if(F.col("on_graph").isNull()).alias("off_graph_ids"),
    )
    out = row_stats.join(id_stats, "run_id")
    return out.select(
        "run_id",
        *[F.col(c).cast("long").alias(c) for c in ["rows", "duplicate_rows", "labelled_ids", "members", "non_members", "other_states", "null_states"]],
        (F.lit(total_ends) - F.col("labelled_endpoints")).cast("long").alias("missing_endpoints"),
        F.col("off_graph_ids").cast("long"),
    )


def compute_then_verify(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Round trip: compute the seeded set, write it as one CSV file, read it back strictly, verify it.

    Verification requires every vertex to be labelled and ignores
    self-loops, so a lost, changed or broken label shows in the counts.
    """
    edges = tables.follow_edges(spark, data_dir)
    result = M.maximal_independent_set(edges, seed=SEED)
    path = join_path(_out(spark, "compute_then_verify", out_dir), "labels")
    L.write_labels(result.labels, path, single_file=True)
    back = L.read_labels(spark, path)
    states = G.resolve_labels(back)
    verdict = V.verify_mis(
        states, edges, require_complete=True, ignore_self_loops=True, hot=hot_vertices(edges)
    )
    vertices = G.endpoints(edges).count()
    labelled = back.count()
    return verdict.select(
        F.lit(vertices).cast("long").alias("vertices"),
        F.lit(labelled).cast("long").alias("labelled"),
        "is_mis",
        "reason",
        "n_adjacent",
        "n_uncovered",
        "n_isolated",
        "n_unlabelled",
    )


def write_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write run r20261109a as exactly one headerless CSV file, replacing the folder, and read it back."""
    labels = tables.claimed_labels(spark, data_dir, LABEL_RUN).select("id", "state").distinct()
    path = join_path(_out(spark, "write_labels", out_dir), "labels")
    L.write_labels(labels, path, single_file=True)
    return L.read_labels(spark, path, allow_null_state=True)


def write_labels_parallel(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every conflict-free run to its own folder in parallel and read them back.

    Runs where some id has two different states (null counting as a value)
    are skipped. Each run's folder ``run_id=<run>`` is replaced; its rows are
    spread over any number of files, written by parallel tasks.
    """
    labels = tables.claimed_labels(spark, data_dir).distinct()
    per_id = labels.groupBy("run_id", "id").agg(F.count(F.lit(1)).alias("n"))
    bad_runs = per_id.where(F.col("n") > 1).select("run_id").distinct()
    clean = labels.join(bad_runs, "run_id", "left_anti")
    root = join_path(_out(spark, "write_labels_parallel", out_dir), "labels")
    L.write_labels_by(clean, root, "run_id", single_file=False)
    written = clean.select("run_id").distinct()
    back = spark.read.schema("id BIGINT, state INT, run_id STRING").option("mode", "FAILFAST").csv(root, header=False)
    # Folders of runs not written now may remain from earlier writes; read only this run's.
    return back.join(written, "run_id", "left_semi").select("run_id", "id", "state")
