"""Jobs over raw edge-list and labelling files, and the command-line requests on them.

Raw files arrive as tables of lines ``(path, line_no, line)``. Each path is
one graph (or one labelling). Every job parses all files at once with the
strict line rules, and runs the per-file computations -- the seeded set,
verification, profiles -- as *keyed* operators: the file path (or a
(graph, labelling) pair) is a key column, so thousands of small graphs are
handled by a few Spark jobs rather than one job per file.

A file is accepted only when every line is valid (and, for labellings,
when no id has two different states).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from graphsets.operators import graph as G
from graphsets.operators import mis as M
from graphsets.operators import shared as S
from graphsets.operators import verify as V
from graphsets.operators.skew import hot_vertices
from graphsets.plans import tables
from graphsets.plans.follow_graph import SEED
from graphsets.sources import lines as L
from graphsets.sources.deliveries import Deliveries
from graphsets.sources.workspace import fresh_dir, join_path, read_text, work_dir, write_text

PAIR = ["graph_path", "labels_path"]
#: Holds the fingerprint of the lines, stored beside the label folders once all of them are written.
COMPUTED = "computed.txt"


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, job)


def _parsed_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_edge_lines(tables.edge_lines(spark, data_dir))


def _parsed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.parse_label_lines(tables.label_lines(spark, data_dir))


def accepted_edges(parsed: DataFrame) -> DataFrame:
    """Valid lines of files whose every line is valid: ``(path, line_no, src, dst)``."""
    rejected = parsed.where(~F.col("valid")).select("path").distinct()
    return parsed.join(rejected, "path", "left_anti").select("path", "line_no", "src", "dst")


def label_file_status(parsed_labels: DataFrame) -> DataFrame:
    """Per labelling file: ``(path, total_lines, bad_lines, first_bad_line, conflicting_ids, first_conflict_line, accepted)``."""
    quality = L.file_quality(parsed_labels).drop("accepted")
    conflicts = L.label_conflicts(parsed_labels)
    joined = quality.join(conflicts, "path", "left").fillna(0, ["conflicting_ids"])
    return joined.withColumn("accepted", (F.col("bad_lines") == 0) & (F.col("conflicting_ids") == 0))


def accepted_labels(parsed_labels: DataFrame) -> DataFrame:
    """Distinct ``(path, id, state)`` of accepted labelling files."""
    status = label_file_status(parsed_labels).where(F.col("accepted")).select("path")
    return parsed_labels.join(status, "path", "left_semi").select("path", "id", "state").distinct()


# --- parsing and quarantine ------------------------------------------------


def read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw edge line parsed strictly: ``(path, line_no, src, dst, valid)``."""
    return _parsed_edges(spark, data_dir)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw labelling line parsed strictly: ``(path, line_no, id, state, valid)``."""
    return _parsed_labels(spark, data_dir)


def edge_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge files a strict reader rejects: first bad line and its exact text, bad and total line counts."""
    parsed = L.parse_edge_lines(tables.edge_lines(spark, data_dir), keep_line=True)
    bad = F.when(~F.col("valid"), F.struct("line_no", "line"))
    per_file = parsed.groupBy("path").agg(
        F.min(bad).alias("first_bad"),
        F.count_if(~F.col("valid")).alias("bad_lines"),
        F.count(F.lit(1)).alias("total_lines"),
    )
    return per_file.where(F.col("bad_lines") > 0).select(
        "path",
        F.col("first_bad.line_no").alias("first_bad_line"),
        F.col("first_bad.line").alias("first_bad_text"),
        F.col("bad_lines").cast("long"),
        F.col("total_lines").cast("long"),
    )


def label_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelling files a strict reader rejects, with reason, first failing line and counts."""
    status = label_file_status(_parsed_labels(spark, data_dir)).where(~F.col("accepted"))
    invalid = F.col("bad_lines") > 0
    return status.select(
        "path",
        F.when(invalid, F.lit("invalid_line")).otherwise(F.lit("conflict")).alias("reason"),
        F.when(invalid, F.col("first_bad_line")).otherwise(F.col("first_conflict_line")).cast("long").alias("first_bad_line"),
        F.col("bad_lines").cast("long"),
        F.col("conflicting_ids").cast("long"),
    )


def edge_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edge file: lines, valid lines, vertices, loop lines, distinct edges, and acceptance."""
    parsed = _parsed_edges(spark, data_dir)
    valid = parsed.where(F.col("valid"))
    line_stats = parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("valid")).alias("valid_lines"),
        F.count_if(F.col("valid") & (F.col("src") == F.col("dst"))).alias("loop_lines"),
    )
    vertex_stats = G.endpoints(valid, ["path"]).groupBy("path").agg(F.count(F.lit(1)).alias("vertices"))
    edge_stats = G.undirected_edges(valid, ["path"]).groupBy("path").agg(F.count(F.lit(1)).alias("edges"))
    out = line_stats.join(vertex_stats, "path", "left").join(edge_stats, "path", "left")
    out = out.fillna(0, ["vertices", "edges"])
    return out.select(
        "path",
        *[F.col(c).cast("long").alias(c) for c in ["lines", "valid_lines", "vertices", "loop_lines", "edges"]],
        (F.col("lines") == F.col("valid_lines")).alias("accepted"),
    )


def load_edge_lines(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Store one delivery of raw edge files below ``root`` and return its name.

    ``lines`` holds ``(path, line_no, line)``. Files with an invalid line are rejected whole. The
    accepted rows, the quarantine and all earlier deliveries are read through
    :class:`graphsets.sources.deliveries.Deliveries`; see :func:`stored_edges`.
    """
    store = Deliveries(spark, root)
    delivery = store.begin()
    parsed = _stage(L.parse_edge_lines(lines), fresh_dir(spark, "staging"), "edge_lines")
    accepted_edges(parsed).write.parquet(store.folder("edges", delivery))
    store.commit(delivery, L.file_quality(parsed))
    return delivery


def stored_edges(spark: SparkSession, root: str) -> DataFrame:
    """The edges of all files that :func:`load_edge_lines` stored, as last delivered: ``(path, line_no, src, dst)``."""
    schema = "path STRING, line_no BIGINT, src BIGINT, dst BIGINT, delivery STRING"
    reader = spark.read.schema(schema).option("basePath", join_path(root, "edges"))
    return Deliveries(spark, root).latest("edges", lambda folders: reader.parquet(*folders))


def ingest_edge_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load accepted edge files into a typed table and quarantine the rest.

    A file replaces its earlier load, also if it is rejected now; a rerun after a stop loads every
    file exactly once. Returns the accepted rows as stored: ``(path, line_no, src, dst)``.
    """
    root = _out(spark, "ingest_edge_files", out_dir)
    delivery = load_edge_lines(spark, tables.edge_lines(spark, data_dir), root)
    schema = "path STRING, line_no BIGINT, src BIGINT, dst BIGINT"
    return spark.read.schema(schema).parquet(Deliveries(spark, root).folder("edges", delivery))


def ingest_label_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load accepted labelling files into a typed table and quarantine the rest.

    Stored like edge files; the quarantine also gives the reason (``invalid_line`` or
    ``conflict``). Returns the distinct ``(path, id, state)`` rows as stored.
    """
    store = Deliveries(spark, _out(spark, "ingest_label_files", out_dir))
    delivery = store.begin()
    parsed = _stage(_parsed_labels(spark, data_dir), fresh_dir(spark, "staging"), "label_lines")
    status = _stage(label_file_status(parsed), fresh_dir(spark, "staging"), "label_files")
    good = parsed.join(status.where("accepted").select("path"), "path", "left_semi").select("path", "id", "state").distinct()
    good.write.parquet(store.folder("labels", delivery))
    reason = F.when(F.col("bad_lines") > 0, F.lit("invalid_line")).when(~F.col("accepted"), F.lit("conflict"))
    store.commit(delivery, status.withColumn("reason", reason))
    return spark.read.schema("path STRING, id BIGINT, state INT").parquet(store.folder("labels", delivery))


# --- the seeded set per file ------------------------------------------------


def _file_sets(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> M.MisResult:
    good = accepted_edges(_parsed_edges(spark, data_dir)).select("path", "src", "dst")
    return M.maximal_independent_set(good, keys=["path"], seed=SEED, state_dir=state_dir, input_id=data_dir)


def _computed_dir(spark: SparkSession, data_dir: str) -> str:
    """Where :func:`compute_job` keeps the labels of the files in ``data_dir``."""
    return work_dir(spark, "compute_job", hashlib.sha256(data_dir.encode()).hexdigest()[:16])


def compute_edge_lines(spark: SparkSession, lines: DataFrame, root: str) -> DataFrame:
    """Compute the seeded set of every accepted file of a delivery and store each as one CSV file.

    All files are computed together, keyed by path. Each graph's ``id,state`` lines go to a folder
    of their own as one headerless file. The labels replace those of earlier deliveries of the same
    paths, and a file that is rejected now has none left; :func:`stored_labels` reads them. The
    round state lives in ``state/``, so a stopped run resumes after its last completed round.
    Returns ``(path, id, state, decided_round)``.
    """
    store = Deliveries(spark, root)
    delivery = store.begin()
    # The lines are told apart while they are staged, not by reading them again.
    seen = Observation()
    parsed = L.parse_edge_lines(lines.observe(seen, *M.fingerprint_columns(lines.columns)))
    parsed = _stage(parsed, fresh_dir(spark, "staging"), "edge_lines")
    print_ = [int(seen.get[name] or 0) for name in ("n", "all", "sum")]
    good = accepted_edges(parsed).select("path", "src", "dst")
    result = M.maximal_independent_set(
        good, keys=["path"], seed=SEED, state_dir=join_path(root, "state"), input_fingerprint=print_
    )
    labels = result.labels
    L.write_labels_by(labels.select(F.col("path").alias("graph"), "id", "state"), store.folder("labels", delivery), "graph")
    store.commit(delivery, L.file_quality(parsed))
    result.finish()
    write_text(spark, join_path(root, COMPUTED), str(print_))
    return labels


def stored_labels(spark: SparkSession, root: str) -> DataFrame:
    """The label lines that :func:`compute_edge_lines` stored, as of each file's last delivery: ``(path, id, state)``."""

    def read(folders: list[str]) -> DataFrame:
        rows = L.read_labels_by(spark, join_path(root, "labels"), "delivery", "graph", folders=folders)
        return rows.withColumnRenamed("graph", "path")

    return Deliveries(spark, root).latest("labels", read)


def stored_files(spark: SparkSession, edges_root: str, labels_root: str) -> DataFrame:
    """What is stored of every delivered file: ``(path, edges, labels, members, invalid_lines)``.

    The roots are those of :func:`load_edge_lines` and :func:`compute_edge_lines`.
    """
    edges = stored_edges(spark, edges_root).groupBy("path").agg(F.count("*").alias("edges"))
    labels = stored_labels(spark, labels_root).groupBy("path").agg(
        F.count("*").alias("labels"), F.count_if(F.col("state") == G.MEMBER).alias("members")
    )
    store = Deliveries(spark, edges_root)
    rejected = store.quarantine().select("path", F.col("bad_lines").alias("invalid_lines"))
    out = store.files().select("path")
    for part in (edges, labels, rejected):
        out = out.join(part, "path", "left")
    return out.fillna(0)


def compute_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute and store the seeded set of every accepted edge file; see :func:`compute_edge_lines`."""
    return compute_edge_lines(spark, tables.edge_lines(spark, data_dir), out_dir or _computed_dir(spark, data_dir))


def edge_file_mis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted edge file: vertices, members, share, rounds and iterations of its seeded set."""
    return _file_sets(spark, data_dir).summary().drop("elapsed_ms")


def compute_verify_edge_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute, write, read back and strictly verify the seeded set of every accepted edge file.

    Each file's labels are written to their own folder as one CSV file, the
    folders are read back strictly, and each labelling is verified against
    its own file with self-loops ignored and every vertex required.
    """
    root = _out(spark, "compute_verify_edge_files", out_dir)
    good = accepted_edges(_parsed_edges(spark, data_dir)).select("path", "src", "dst")
    result = M.maximal_independent_set(good, keys=["path"], seed=SEED)
    labels_root = join_path(root, "labels")
    L.write_labels_by(result.labels.select(F.col("path").alias("graph"), "id", "state"), labels_root, "graph")
    back = L.read_labels_by(spark, labels_root, "graph").withColumnRenamed("graph", "path")
    return _check_stored(good, back).drop("members", "is_mis")


def verify_computed_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strictly verify the label folders that :func:`compute_job` stored, one row per accepted file.

    Labels come from storage only; the job runs first if it never finished
    for the present lines. A file whose folder is missing has no labelled vertex.
    A stored line that is not a valid label line fails the query.
    """
    root = out_dir or _computed_dir(spark, data_dir)
    if read_text(spark, join_path(root, COMPUTED)) != str(M.fingerprint(tables.edge_lines(spark, data_dir))):
        compute_job(spark, data_dir, root)
    good = accepted_edges(_parsed_edges(spark, data_dir)).select("path", "src", "dst")
    return _check_stored(good, stored_labels(spark, root))


def _check_stored(good: DataFrame, back: DataFrame) -> DataFrame:
    """Verify the labels ``(path, id, state)`` that were read back against their files' edges in ``good``."""
    paths = good.select("path").distinct()
    back = back.join(paths, "path", "left_semi")
    verdicts = V.verify_mis(
        G.resolve_labels(back, ["path"]),
        good,
        ["path"],
        subjects=paths,
        require_complete=True,
        ignore_self_loops=True,
        hot=hot_vertices(good, ["path"]),
    )
    vertices = G.endpoints(good, ["path"]).groupBy("path").agg(F.count(F.lit(1)).alias("vertices"))
    labelled = back.groupBy("path").agg(
        F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("state") == G.MEMBER).alias("members")
    )
    out = verdicts.join(vertices, "path", "left").join(labelled, "path", "left")
    return out.fillna(0, ["vertices", "labelled", "members"]).select(
        "path",
        "vertices",
        "labelled",
        "members",
        "is_mis",
        "reason",
        "n_adjacent",
        "n_uncovered",
        "n_isolated",
        "n_unlabelled",
    )


# --- requests ----------------------------------------------------------------


def verify_pairs(requests: DataFrame) -> DataFrame:
    """Requests whose args are exactly ``['verify', graph path, labels path]``: ``(request_id, graph_path, labels_path)``."""
    ok = (F.size("args") == 3) & (F.get(F.col("args"), 0) == "verify")
    return requests.where(ok).select(
        "request_id",
        F.get(F.col("args"), 1).alias("graph_path"),
        F.get(F.col("args"), 2).alias("labels_path"),
    )


def _stage(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` once under the run's staging folder and read it back.

    Raw lines are parsed (a regular expression per field) and de-duplicated
    once per job; every later branch of the job reads the staged Parquet
    instead of repeating that work, and the plans stay small.
    """
    path = join_path(root, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _pair_inputs(spark: SparkSession, data_dir: str, root: str):
    staging = fresh_dir(spark, "staging")
    parsed_e = _stage(_parsed_edges(spark, data_dir), staging, "edge_lines")
    parsed_l = _stage(_parsed_labels(spark, data_dir), staging, "label_lines")
    e_status = L.file_quality(parsed_e).select(
        F.col("path").alias("graph_path"), F.col("accepted").alias("graph_ok")
    )
    l_status = label_file_status(parsed_l).select(
        F.col("path").alias("labels_path"), F.col("accepted").alias("labels_ok")
    )
    # One row per file: small, and read by every later branch.
    e_status = _stage(e_status, staging, "edge_files")
    l_status = _stage(l_status, staging, "label_files")
    return parsed_e, parsed_l, e_status, l_status


def _verify_pairs(parsed_e: DataFrame, parsed_l: DataFrame, pairs: DataFrame, strict: bool) -> DataFrame:
    """Verify each (graph_path, labels_path) in ``pairs`` (both files accepted).

    All labellings of a graph are checked in one pass over its edges.
    """
    staging = fresh_dir(pairs.sparkSession, "staging")
    pairs = _stage(pairs, staging, "pairs")
    edges = parsed_e.where(F.col("valid")).select(F.col("path").alias("graph_path"), "src", "dst")
    edges = _stage(edges.join(pairs.select("graph_path"), "graph_path", "left_semi"), staging, "graph_edges")
    labels = parsed_l.where(F.col("valid")).select(F.col("path").alias("labels_path"), "id", "state")
    states = G.resolve_labels(pairs.join(labels, "labels_path"), PAIR)
    hot = hot_vertices(edges, ["graph_path"])
    return S.verify_labellings(states, edges, pairs, ["graph_path"], require_complete=strict, ignore_self_loops=strict, hot=hot)


def verify_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check each verify request's labelling file against its graph file.

    ``status`` is ``missing`` when either path has no lines, ``bad_input``
    when either file has an invalid line or a conflicting id, else ``ok``
    with the verdict (``is_mis``) and violation counts. Each distinct
    (graph, labelling) pair is verified once, however often it is requested.
    """
    requests = verify_pairs(tables.job_requests(spark, data_dir))
    parsed_e, parsed_l, e_status, l_status = _pair_inputs(spark, data_dir, _out(spark, "verify_job", out_dir))
    req = requests.join(e_status, "graph_path", "left").join(l_status, "labels_path", "left")
    status = (
        F.when(F.col("graph_ok").isNull() | F.col("labels_ok").isNull(), F.lit("missing"))
        .when(~F.col("graph_ok") | ~F.col("labels_ok"), F.lit("bad_input"))
        .otherwise(F.lit("ok"))
    )
    req = req.withColumn("status", status)
    pairs = req.where(F.col("status") == "ok").select(*PAIR).distinct()
    verdicts = _verify_pairs(parsed_e, parsed_l, pairs, strict=False)
    out = req.join(verdicts, PAIR, "left")
    return out.select(
        "request_id",
        "status",
        "is_mis",
        "n_adjacent",
        "n_self_loop",
        "n_uncovered",
        "n_isolated",
        "n_unlabelled",
    )


def verify_edge_file_claims(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Strict verdict per distinct (graph file, labelling file) pair named in verify requests.

    Pairs whose files are both present are reported; a pair with an invalid
    line or conflicting id gets ``bad_input`` and null counts.
    """
    requests = verify_pairs(tables.job_requests(spark, data_dir))
    root = _out(spark, "verify_edge_file_claims", out_dir)
    parsed_e, parsed_l, e_status, l_status = _pair_inputs(spark, data_dir, root)
    pairs = requests.select(*PAIR).distinct().join(e_status, "graph_path").join(l_status, "labels_path")
    good = pairs.where(F.col("graph_ok") & F.col("labels_ok")).select(*PAIR)
    verdicts = _verify_pairs(parsed_e, parsed_l, good, strict=True)
    out = pairs.join(verdicts, PAIR, "left")
    ok = F.col("graph_ok") & F.col("labels_ok")
    return out.select(
        *PAIR,
        F.when(ok, F.col("reason")).otherwise(F.lit("bad_input")).alias("reason"),
        *[F.when(ok, F.col(c)).cast("long").alias(c) for c in ["n_adjacent", "n_uncovered", "n_isolated", "n_unlabelled"]],
    )


def label_file_coverage(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each verify request's (graph, labelling) pair: labelled, missing, extra, odd and conflicting ids."""
    requests = verify_pairs(tables.job_requests(spark, data_dir))
    root = _out(spark, "label_file_coverage", out_dir)
    parsed_e, parsed_l, e_status, l_status = _pair_inputs(spark, data_dir, root)
    pairs = requests.select(*PAIR).distinct().join(e_status.select("graph_path"), "graph_path").join(
        l_status.select("labels_path"), "labels_path"
    )
    # Stored, so that its true size is known when the label rows are joined to it.
    pairs = _stage(pairs, fresh_dir(spark, "staging"), "pairs")
    # No valid line lacks an id; said here, both uses below share one shuffle of the endpoints.
    graph_ids = G.endpoints(parsed_e.where(F.col("valid")), ["path"]).where(F.col("id").isNotNull()).select(
        F.col("path").alias("graph_path"), "id"
    )
    label_ids = (
        parsed_l.where(F.col("valid"))
        .groupBy(F.col("path").alias("labels_path"), "id")
        .agg(
            F.max((~F.col("state").isin(G.MEMBER, G.EXCLUDED)).cast("int")).alias("odd"),
            (F.min("state") != F.max("state")).alias("conflict"),
        )
    )
    # A pair's vertices are those of its graph: only the labels are joined to the pairs, and a graph is
    # not copied for each of its labellings.
    sizes = graph_ids.groupBy("graph_path").agg(F.count(F.lit(1)).alias("graph_vertices"))
    claimed = pairs.join(label_ids, "labels_path").join(
        graph_ids.withColumn("in_graph", F.lit(True)), ["graph_path", "id"], "left"
    )
    stats = claimed.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("labelled_ids"),
        F.count("in_graph").alias("known"),
        F.count_if(F.col("odd") == 1).alias("other_states"),
        F.count_if(F.col("conflict")).alias("conflicting"),
    )
    out = pairs.join(sizes, "graph_path", "left").join(stats, PAIR, "left").fillna(0)
    out = out.withColumn("missing", F.col("graph_vertices") - F.col("known"))
    out = out.withColumn("extra", F.col("labelled_ids") - F.col("known"))
    return out.select(
        *PAIR,
        *[F.col(c).cast("long").alias(c) for c in ["graph_vertices", "labelled_ids", "missing", "extra", "other_states", "conflicting"]],
    )


def run_job_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Dispatch every submitted command line as the command-line entry point would.

    ``outcome``: ``usage`` unless args are exactly ``compute|verify`` plus
    two paths; ``missing`` when a named file has no lines; ``bad_input``
    when a file it reads is rejected; else ``computed`` (with ``members``,
    the seeded set's size) or ``yes``/``no`` from the verdict. Computations
    run once per distinct graph and verifications once per distinct pair;
    no job runs for a usage error. Each computed labelling is written to its
    request's output path as one headerless CSV file, under
    ``outputs/output=<path>``.
    """
    root = _out(spark, "run_job_requests", out_dir)
    requests = tables.job_requests(spark, data_dir)
    parsed_e, parsed_l, e_status, l_status = _pair_inputs(spark, data_dir, root)
    cmd = F.get(F.col("args"), 0)
    usable = F.coalesce((F.size("args") == 3) & cmd.isin("compute", "verify"), F.lit(False))
    req = requests.select(
        "request_id",
        "submitted_at",
        cmd.alias("command"),
        usable.alias("usable"),
        F.when(usable, F.get(F.col("args"), 1)).alias("graph_path"),
        F.when(usable, F.get(F.col("args"), 2)).alias("second"),
    )
    req = req.join(e_status, "graph_path", "left").join(
        l_status.withColumnRenamed("labels_path", "second"), "second", "left"
    )
    is_verify = F.col("command") == "verify"
    missing = F.col("graph_ok").isNull() | (is_verify & F.col("labels_ok").isNull())
    bad = ~F.col("graph_ok") | (is_verify & ~F.col("labels_ok"))
    stage = (
        F.when(~F.col("usable"), F.lit("usage"))
        .when(missing, F.lit("missing"))
        .when(bad, F.lit("bad_input"))
        .when(is_verify, F.lit("verify"))
        .otherwise(F.lit("compute"))
    )
    req = req.withColumn("stage", stage)

    # compute: one seeded set per distinct accepted graph
    to_compute = req.where(F.col("stage") == "compute").select(F.col("graph_path").alias("path")).distinct()
    good = accepted_edges(parsed_e).join(to_compute, "path", "left_semi").select("path", "src", "dst")
    result = M.maximal_independent_set(good, keys=["path"], seed=SEED)
    labels = result.labels
    members = labels.groupBy(F.col("path").alias("graph_path")).agg(
        F.count_if(F.col("state") == G.MEMBER).alias("members")
    )
    # One folder per requested output path; the latest request for a path decides its graph.
    targets = (
        req.where(F.col("stage") == "compute")
        .groupBy(F.col("second").alias("output"))
        .agg(F.max_by("graph_path", F.struct("submitted_at", "request_id")).alias("path"))
    )
    outputs = targets.join(labels, "path").select("output", "id", "state")
    L.write_labels_by(outputs, join_path(root, "outputs"), "output")

    # verify: one verdict per distinct pair
    pairs = (
        req.where(F.col("stage") == "verify")
        .select("graph_path", F.col("second").alias("labels_path"))
        .distinct()
    )
    verdicts = _verify_pairs(parsed_e, parsed_l, pairs, strict=False).select(
        "graph_path", F.col("labels_path").alias("second"), "is_mis"
    )
    out = req.join(members, "graph_path", "left").join(verdicts, ["graph_path", "second"], "left")
    outcome = (
        F.when(F.col("stage") == "compute", F.lit("computed"))
        .when(F.col("stage") == "verify", F.when(F.col("is_mis"), F.lit("yes")).otherwise(F.lit("no")))
        .otherwise(F.col("stage"))
    )
    return out.select(
        "request_id",
        "command",
        outcome.alias("outcome"),
        F.when(F.col("stage") == "compute", F.coalesce(F.col("members"), F.lit(0))).cast("long").alias("members"),
    )
