"""Jobs over the follower graph: structure, profiles and the seeded set.

The follower graph is stored as directed follow rows with repeats,
follow-backs and self-loops, and heavy skew (a few accounts are followed by
a large share of all rows). Every job here treats it as undirected and
keeps hub accounts from landing on one task: aggregations are partial
(map-side) before the shuffle, and joins of edges to account tables go
through :func:`graphsets.operators.skew.endpoint_join` with a bounded hot
set.

Each function takes ``(spark, data_dir)``, reads the tables it needs from
``data_dir`` and returns a DataFrame. Jobs that store results write under
the session's work directory (see :mod:`graphsets.sources.workspace`)
unless an ``out_dir`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphsets.operators import graph as G
from graphsets.operators import mis as M
from graphsets.operators.skew import endpoint_join, hot_vertices
from graphsets.operators.waves import edges_by_degree, independent_waves, rank
from graphsets.plans import tables
from graphsets.sources.workspace import fresh_dir, join_path, work_dir

SEED = 42
LABEL_RUN = "r20261109a"
DIRTY_RUN = "r20261201x"
PROPOSAL_RUN = "r20261102a"
SWEEP_SEEDS = (1, 2, 3, 4, 5)


def _out(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or work_dir(spark, job)


def _replace_table(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _hot(edges: DataFrame) -> DataFrame:
    return hot_vertices(edges)


# --- structure -------------------------------------------------------------


def graph_from_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct account on a follow row, undecided: ``(id, state)``."""
    return G.from_edges(tables.follow_edges(spark, data_dir)).vertices.select("id", F.col("state").cast("int"))


def graph_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelling run's vertex table: labelled ids plus all follow-row endpoints.

    ``(run_id, id, state, conflict)``: unlabelled endpoints get 0; a null
    state counts as 0; an id given two different states gets 0 and
    ``conflict`` true. The endpoint set is laid under every run by
    exploding the (few) run ids, never by a cross join.
    """
    labels = tables.claimed_labels(spark, data_dir)
    runs = sorted(r["run_id"] for r in labels.select("run_id").distinct().collect())
    ends = G.endpoints(tables.follow_edges(spark, data_dir))
    run_list = F.array(*[F.lit(r) for r in runs]) if runs else F.array().cast("array<string>")
    per_run_ends = ends.select(F.explode(run_list).alias("run_id"), "id")
    resolved = G.resolve_labels(labels, ["run_id"])
    return resolved.join(per_run_ends, ["run_id", "id"], "full").select(
        "run_id",
        "id",
        F.coalesce("state", F.lit(G.UNDECIDED)).cast("int").alias("state"),
        F.coalesce("conflict", F.lit(False)).alias("conflict"),
    )


def _run_states(spark: SparkSession, data_dir: str, run_id: str) -> DataFrame:
    return G.resolve_labels(tables.claimed_labels(spark, data_dir, run_id).drop("run_id"))


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every follow row with its endpoints' states under run r20261109a (0 if unlabelled)."""
    edges = tables.follow_edges(spark, data_dir)
    states = _run_states(spark, data_dir, LABEL_RUN).select("id", "state")
    hot = _hot(edges)
    src_side = states.select("id", F.col("state").alias("src_state"))
    dst_side = states.select("id", F.col("state").alias("dst_state"))
    out = endpoint_join(edges, "src", src_side, "left", hot)
    out = endpoint_join(out, "dst", dst_side, "left", hot)
    return out.select(
        "src",
        "dst",
        F.coalesce("src_state", F.lit(0)).cast("int").alias("src_state"),
        F.coalesce("dst_state", F.lit(0)).cast("int").alias("dst_state"),
    )


def degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row ends per account ``(id, degree)``: repeats count, a self-loop counts 2."""
    return G.degrees(tables.follow_edges(spark, data_dir))


def isolated_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled ``(run_id, id, state)`` rows whose id is on no follow row."""
    labels = tables.claimed_labels(spark, data_dir).distinct()
    ends = G.endpoints(tables.follow_edges(spark, data_dir))
    return labels.join(ends, "id", "left_anti").select("run_id", "id", "state")


def neighbor_max_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, the largest id it shares a row with; a self-loop counts itself."""
    pairs = G.neighbor_pairs(tables.follow_edges(spark, data_dir), loops=True)
    return pairs.groupBy("id").agg(F.max("nbr").alias("max_neighbor"))


def member_neighbor_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, how many distinct other accounts next to it are members of run r20261109a."""
    edges = tables.follow_edges(spark, data_dir)
    members = _run_states(spark, data_dir, LABEL_RUN).where(F.col("state") == G.MEMBER).select("id")
    pairs = G.undirected_edges(edges)
    both_ways = pairs.select(F.col("src").alias("id"), F.col("dst").alias("nbr")).unionByName(
        pairs.select(F.col("dst").alias("id"), F.col("src").alias("nbr"))
    )
    touched = endpoint_join(both_ways, "nbr", members, "left_semi", _hot(edges))
    counts = touched.groupBy("id").agg(F.count(F.lit(1)).alias("member_neighbors"))
    vertices = G.endpoints(edges)
    out = vertices.join(counts, "id", "left").fillna(0, ["member_neighbors"])
    return out.select(
        "id", (F.col("member_neighbors") > 0).alias("has_member_neighbor"), F.col("member_neighbors").cast("long")
    )


def apply_decisions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge run r20261102a's states into the undecided vertices of run r20261201x.

    The base labelling covers run r20261201x's ids plus every endpoint;
    null, omitted and conflicting ids are undecided. Decided vertices keep
    their state whatever it is. The merged labelling replaces the earlier
    table and is returned as stored: ``(id, state, changed)``.
    """
    edges = tables.follow_edges(spark, data_dir)
    base = G.from_labels(tables.claimed_labels(spark, data_dir, DIRTY_RUN).drop("run_id"), edges)
    proposals = G.resolve_labels(tables.claimed_labels(spark, data_dir, PROPOSAL_RUN).drop("run_id"))
    proposals = proposals.where(~F.col("conflict")).select("id", "state")
    merged = G.apply_decisions(base, proposals)
    return _replace_table(merged, join_path(_out(spark, "apply_decisions", out_dir), "labels"))


# --- profiles --------------------------------------------------------------


def conflict_free_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """All accounts in waves without linked accounts, for work that must not touch neighbours at once: ``(id, wave)``."""
    return independent_waves(tables.follow_edges(spark, data_dir), seed=SEED)


def community_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The follower graph condensed to communities around well-connected accounts.

    Centres are the set in which no centre has a better-connected centre as neighbour; every other
    account belongs to its best-connected neighbouring centre. Stores ``(id, centre)`` as a table,
    replacing the earlier one, and returns how many follow rows join each pair of communities, or
    run inside one: ``(src, dst, rows)`` with the centres' ids, the smaller first.
    """
    edges = tables.follow_edges(spark, data_dir)
    pairs = _replace_table(G.undirected_edges(edges), join_path(fresh_dir(spark, "communities"), "pairs"))
    hot = _hot(pairs)
    centres = M.maximal_independent_set(edges_by_degree(pairs, seed=SEED, hot=hot), G.endpoints(edges), ranked=True).labels
    members = centres.where(F.col("state") == G.MEMBER).select("id")
    ranked = members.join(G.degrees(pairs), "id", "left").fillna(0, ["degree"]).select("id", rank("degree", "id", SEED, "md5").alias("centre"))
    near = endpoint_join(G.neighbor_pairs(pairs), "nbr", ranked, "inner", hot).groupBy("id").agg(F.max("centre").alias("centre"))
    others = near.join(members, "id", "left_anti").select("id", F.col("centre.id").alias("centre"))
    communities = _replace_table(
        others.unionByName(members.withColumn("centre", F.col("id"))), join_path(_out(spark, "community_graph", out_dir), "communities")
    )
    joined = edges
    for end in ("src", "dst"):
        joined = endpoint_join(joined, end, communities.withColumnRenamed("centre", f"{end}_centre"), "inner", hot)
    a, b = F.col("src_centre"), F.col("dst_centre")
    return joined.groupBy(F.least(a, b).alias("src"), F.greatest(a, b).alias("dst")).agg(F.count("*").alias("rows"))


def graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: rows, distinct pairs, self-loops, vertices, undirected edges, follow-backs, max degree.

    Two aggregations (per unordered pair, per account), each pre-aggregated
    map-side, folded into one row without joining.
    """
    edges = tables.follow_edges(spark, data_dir)
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    per_pair = edges.groupBy(lo.alias("a"), hi.alias("b")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max((F.col("src") < F.col("dst")).cast("int")).alias("fwd"),
        F.max((F.col("src") > F.col("dst")).cast("int")).alias("bwd"),
    )
    loop = F.col("a") == F.col("b")
    pair_stats = per_pair.agg(
        F.sum("rows").alias("edge_rows"),
        F.sum(F.when(loop, F.lit(1)).otherwise(F.col("fwd") + F.col("bwd"))).alias("distinct_pairs"),
        F.sum(F.when(loop, F.col("rows")).otherwise(0)).alias("self_loop_rows"),
        F.count_if(~loop).alias("undirected_edges"),
        F.count_if(~loop & (F.col("fwd") == 1) & (F.col("bwd") == 1)).alias("reciprocal_pairs"),
    )
    vertex_stats = G.degrees(edges).agg(F.count(F.lit(1)).alias("vertices"), F.max("degree").alias("max_degree"))
    names = ["edge_rows", "distinct_pairs", "self_loop_rows", "vertices", "undirected_edges", "reciprocal_pairs", "max_degree"]
    long_form = pair_stats.select(
        F.explode(
            F.array(*[F.struct(F.lit(n).alias("k"), F.col(n).cast("long").alias("v")) for n in pair_stats.columns])
        ).alias("kv")
    ).unionByName(
        vertex_stats.select(
            F.explode(
                F.array(*[F.struct(F.lit(n).alias("k"), F.col(n).cast("long").alias("v")) for n in vertex_stats.columns])
            ).alias("kv")
        )
    )
    row = long_form.agg(*[F.max(F.when(F.col("kv.k") == n, F.col("kv.v"))).alias(n) for n in names])
    return row.select(*[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in names])


def undirected_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The simple undirected edge set ``(src < dst, rows)``, stored as a table replacing the earlier one."""
    pairs = G.undirected_edges(tables.follow_edges(spark, data_dir), with_rows=True)
    return _replace_table(pairs, join_path(_out(spark, "undirected_edges", out_dir), "edges"))


def duplicate_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered pairs stored more than once, split into exact redeliveries and re-follows."""
    edges = tables.follow_edges(spark, data_dir, with_times=True)
    per_row = edges.groupBy("src", "dst", "followed_at", "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    per_pair = per_row.groupBy("src", "dst").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_pair.where(F.col("copies") >= 2).select(
        "src",
        "dst",
        F.col("copies").cast("long"),
        F.col("distinct_rows").cast("long"),
        (F.col("copies") - F.col("distinct_rows")).cast("long").alias("exact_repeats"),
    )


def self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts following themselves, with loop rows and other rows touching them."""
    edges = tables.follow_edges(spark, data_dir)
    ends = edges.select(
        F.explode(
            F.when(
                F.col("src") == F.col("dst"),
                F.array(F.struct(F.col("src").alias("id"), F.lit(1).alias("loop"))),
            ).otherwise(
                F.array(
                    F.struct(F.col("src").alias("id"), F.lit(0).alias("loop")),
                    F.struct(F.col("dst").alias("id"), F.lit(0).alias("loop")),
                )
            )
        ).alias("e")
    )
    per_id = ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.loop").alias("loop_rows"), F.sum(1 - F.col("e.loop")).alias("other_rows")
    )
    return per_id.where(F.col("loop_rows") > 0).select(
        "id", F.col("loop_rows").cast("long"), F.col("other_rows").cast("long")
    )


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many accounts have each degree: ``(degree, vertices)``."""
    return G.degrees(tables.follow_edges(spark, data_dir)).groupBy("degree").agg(
        F.count(F.lit(1)).alias("vertices")
    )


def top_followed_accounts(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` accounts by distinct followers (ties to the smaller id), ranked from 1.

    The distinct (follower, followed) pairs are pre-aggregated map-side;
    the top-k is taken per partition and merged, never sorting everything.
    """
    edges = tables.follow_edges(spark, data_dir).where(F.col("src") != F.col("dst"))
    followers = edges.select("src", "dst").distinct().groupBy(F.col("dst").alias("id")).agg(
        F.count(F.lit(1)).alias("followers")
    )
    best = followers.orderBy(F.desc("followers"), F.asc("id")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("followers"), F.asc("id")))
    return best.select(rank.cast("int").alias("rank"), "id", F.col("followers").cast("long"))


# --- estimates -------------------------------------------------------------


def approx_distinct_accounts(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct accounts (HyperLogLog++, relative standard deviation ``rsd``)."""
    edges = tables.follow_edges(spark, data_dir)
    ends = edges.select(F.explode(F.array("src", "dst")).alias("id"))
    return ends.agg(F.approx_count_distinct("id", rsd).cast("long").alias("accounts"))


def approx_degree_quantiles(
    spark: SparkSession, data_dir: str, quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Degree quantiles from a mergeable quantile sketch (rank error about 1 / ``accuracy``)."""
    degs = G.degrees(tables.follow_edges(spark, data_dir))
    sketch = degs.agg(F.percentile_approx("degree", list(quantiles), accuracy).alias("d"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return sketch.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("d").alias("degree"))).alias("z")).select(
        F.col("z.q").cast("double").alias("q"), F.col("z.degree").cast("long").alias("degree")
    )


def approx_top_followed(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Accounts receiving at least ``share`` of all follow rows, with their row counts.

    A frequent-items sketch (bounded per partition, merged without a
    shuffle) proposes at most ``2 / share`` candidates; their rows are then
    counted exactly with a broadcast of that bounded candidate list.
    """
    edges = tables.follow_edges(spark, data_dir)
    total = edges.count()
    items = edges.stat.freqItems(["dst"], support=share / 2).collect()[0][0]
    candidates = spark.range(1).select(F.explode(F.array(*[F.lit(int(i)) for i in items] or [F.lit(None).cast("long")])).alias("dst"))
    candidates = candidates.where(F.col("dst").isNotNull())
    counted = edges.join(F.broadcast(candidates), "dst", "left_semi").groupBy("dst").agg(
        F.count(F.lit(1)).alias("est_rows")
    )
    return counted.where(F.col("est_rows") >= F.lit(share) * F.lit(total)).select(
        F.col("dst").alias("id"), F.col("est_rows").cast("long")
    )


# --- the seeded set --------------------------------------------------------


def _mis(spark: SparkSession, data_dir: str, **options) -> M.MisResult:
    return M.maximal_independent_set(tables.follow_edges(spark, data_dir), seed=options.pop("seed", SEED), **options)


def priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's seeded round-one priority ``(id, priority)`` (hex MD5 of '42:1:<id>')."""
    vertices = G.endpoints(tables.follow_edges(spark, data_dir))
    return M.priorities(vertices, SEED, 1, "md5")


def local_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that win round one: no neighbour has a higher seeded priority."""
    edges = tables.follow_edges(spark, data_dir)
    return M.local_maxima(G.undirected_edges(edges), G.endpoints(edges), seed=SEED, round_no=1)


def exclude_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts adjacent to a round-one winner, each once, with state -1."""
    edges = tables.follow_edges(spark, data_dir)
    # Four steps read the distinct pairs.
    pairs = _replace_table(G.undirected_edges(edges), join_path(fresh_dir(spark, "exclude_neighbors"), "pairs"))
    winners = M.local_maxima(pairs, G.endpoints(edges), seed=SEED, round_no=1)
    hot = hot_vertices(pairs)
    out = M.exclude_neighbors(pairs, winners, seed=SEED, round_no=1, hot=hot)
    return out.select("id", F.lit(G.EXCLUDED).cast("int").alias("state"))


def mis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seeded maximal independent set: every account with state and deciding round."""
    return _mis(spark, data_dir).labels


def mis_trace(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Undecided accounts after each iteration, stored as a table: ``(iteration, undecided, elapsed_ms)``."""
    trace = _mis(spark, data_dir).trace()
    return _replace_table(trace, join_path(_out(spark, "mis_trace", out_dir), "trace"))


def mis_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: set size, share of accounts, rounds, iterations and total time."""
    return _mis(spark, data_dir).summary()


def mis_resume_after_stop(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Stop a run after round 2, then restart it from the stored state and finish.

    The restart reads the decisions and working set stored after round 2
    and continues with round 3; the result equals an uninterrupted run.
    """
    state = state_dir or fresh_dir(spark, "mis_resume_after_stop")
    edges = tables.follow_edges(spark, data_dir)
    M.maximal_independent_set(edges, seed=SEED, state_dir=state, stop_after=2, input_id=data_dir)
    return M.maximal_independent_set(edges, seed=SEED, state_dir=state, resume=True, input_id=data_dir).labels


def mis_any_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """A maximal independent set with the fast xxhash64 priorities (seed 42)."""
    return _mis(spark, data_dir, hasher="xxhash64").labels


def mis_hub_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the fast-hashed set decides hub accounts: ``(round, decided, hubs_decided, hubs_left)``.

    A hub has more row ends than a thousandth of all follow rows. There are
    fewer than 2,000 of them, so they are broadcast.
    """
    edges = tables.follow_edges(spark, data_dir)
    hubs = G.degrees(edges).where(F.col("degree") * 1000 > edges.count()).select("id", F.lit(1).alias("hub"))
    labels = _mis(spark, data_dir, hasher="xxhash64").labels
    per_round = labels.join(F.broadcast(hubs), "id", "left").groupBy(F.col("decided_round").alias("round")).agg(
        F.count(F.lit(1)).alias("decided"), F.count("hub").alias("hubs_decided")
    )
    later = Window.orderBy("round").rowsBetween(1, Window.unboundedFollowing)  # at most one row per round
    return per_round.withColumn("hubs_left", F.coalesce(F.sum("hubs_decided").over(later), F.lit(0)))


def neighbor_counts(edges: DataFrame) -> DataFrame:
    """Distinct other accounts next to each vertex ``(id, neighbors)``, 0 included."""
    pairs = G.undirected_edges(edges)
    ends = pairs.select(F.explode(F.array("src", "dst")).alias("id"))
    counts = ends.groupBy("id").agg(F.count(F.lit(1)).alias("neighbors"))
    return G.endpoints(edges).join(counts, "id", "left").fillna(0, ["neighbors"])


def mis_membership_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and members of the seeded set per number of distinct neighbours."""
    edges = tables.follow_edges(spark, data_dir)
    labels = M.maximal_independent_set(edges, seed=SEED).labels
    joined = neighbor_counts(edges).join(labels, "id")
    per = joined.groupBy("neighbors").agg(
        F.count(F.lit(1)).alias("vertices"), F.count_if(F.col("state") == G.MEMBER).alias("members")
    )
    return per.select(
        F.col("neighbors").cast("long"),
        F.col("vertices").cast("long"),
        F.col("members").cast("long"),
        (F.col("members") / F.col("vertices")).cast("double").alias("member_share"),
    )


def mis_seed_sweep(spark: SparkSession, data_dir: str, seeds=SWEEP_SEEDS) -> DataFrame:
    """Set sizes under several seeds, all computed in the same jobs (one graph per seed)."""
    edges = tables.follow_edges(spark, data_dir)
    pairs = G.undirected_edges(edges)
    per_seed = pairs.select(F.explode(F.array(*[F.lit(int(s)) for s in seeds])).alias("seed"), "src", "dst")
    extra = G.endpoints(edges).select(F.explode(F.array(*[F.lit(int(s)) for s in seeds])).alias("seed"), "id")
    result = M.maximal_independent_set(per_seed, extra, keys=["seed"], seed="seed", distinct_pairs=True)
    per = result.labels.groupBy("seed").agg(
        F.count_if(F.col("state") == G.MEMBER).alias("members"), F.max("decided_round").alias("rounds")
    )
    best = F.max("members").over(Window.partitionBy())
    return per.select(
        F.col("seed").cast("int"),
        F.col("members").cast("long"),
        F.col("rounds").cast("int"),
        (F.col("members") == best).alias("largest"),
    )


def compute_follow_graph(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compute the seeded set of the whole follower graph and store it.

    Writes, under the job folder: ``state/`` (each round's decisions and
    undecided count, so a stopped run resumes after its last completed
    round), ``trace/`` (undecided count after each round) and ``labels/``
    (every account's ``id, state, decided_round``, replacing the earlier
    table). Fails rather than store partial labels after 100 rounds.
    """
    root = _out(spark, "compute_follow_graph", out_dir)
    result = M.maximal_independent_set(
        tables.follow_edges(spark, data_dir),
        seed=SEED,
        state_dir=join_path(root, "state"),
        resume=True,
        input_id=data_dir,
    )
    _replace_table(result.trace(), join_path(root, "trace"))
    labels = _replace_table(result.labels, join_path(root, "labels"))
    result.finish()
    return labels
