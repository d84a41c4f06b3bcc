"""The two file-based jobs: compute a set from an edge file, and verify a label file.

``compute_file`` reads a headerless ``src,dst`` file (or folder of files)
strictly, computes the seeded maximal independent set, and writes every
vertex's ``id,state`` line as one headerless CSV file in a folder it
replaces. ``verify_file`` reads an edge file and a label file strictly,
including a folder written by ``compute_file``, and returns one verdict row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphsets.operators import graph as G
from graphsets.operators import mis as M
from graphsets.operators import verify as V
from graphsets.operators.skew import hot_vertices
from graphsets.sources import lines as L


def compute_file(
    spark: SparkSession,
    graph_path: str,
    output_path: str,
    *,
    seed=M.DEFAULT_SEED,
    hasher: str = "md5",
    max_rounds: int = M.DEFAULT_MAX_ROUNDS,
    single_file: bool = True,
    state_dir: str | None = None,
) -> M.MisResult:
    """Edge file in, label file out; returns the result with its trace and summary.

    Any invalid edge line fails the job before anything is written.
    """
    edges = L.read_edges(spark, graph_path)
    result = M.maximal_independent_set(
        edges, seed=seed, hasher=hasher, max_rounds=max_rounds, state_dir=state_dir, input_id=graph_path
    )
    L.write_labels(result.labels, output_path, single_file=single_file)
    result.finish()
    return result


def verify_file(
    spark: SparkSession,
    graph_path: str,
    labels_path: str,
    *,
    require_complete: bool = False,
    ignore_self_loops: bool = False,
) -> DataFrame:
    """Edge file and label file in, one verdict row out (see :func:`graphsets.operators.verify.verify_mis`)."""
    edges = L.read_edges(spark, graph_path)
    states = G.resolve_labels(L.read_labels(spark, labels_path))
    return V.verify_mis(
        states,
        edges,
        require_complete=require_complete,
        ignore_self_loops=ignore_self_loops,
        hot=hot_vertices(edges),
    )
