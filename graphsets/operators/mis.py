"""Maximal independent sets with a seeded form of Luby's parallel algorithm.

A set of vertices is *independent* when no edge joins two members and
*maximal* when every other vertex has a member neighbour. The computation
runs in rounds. In round ``r`` every undecided vertex draws a priority (a
hash of seed, round and id, see :mod:`graphsets.functions.priority`); each
undecided vertex that outranks all its undecided neighbours joins the set
(state 1), and then every undecided neighbour of a new member is excluded
(state -1). Both record ``decided_round = r``. Rounds repeat until no vertex
is undecided. The top-ranked vertex always wins, so every round decides at
least one vertex; O(log n) rounds are expected.

One round as relations, with ``A`` the undecided vertices and ``E`` the
distinct loop-free edges between them, each stored once:

1. Losers ``L``: the lower-ranked end of every edge. Priority is a pure
   function of the id, so this is a projection of ``E`` with no join. It is
   made when ``E`` is stored: edges lead from the winner of the coming round
   to its loser, so each edge is hashed once a round however often it is read.
2. Winners ``W = A - L``.
3. Excluded ``X``: the losers of edges whose winning end is in ``W``.
4. Next ``A = L - X`` (every vertex of ``A`` is in ``W`` or ``L``).
5. Next ``E``: the edges of ``E`` with both ends in the next ``A``.

Each round's decisions and the next ``A`` and ``E`` are written as Parquet
under a state folder and read back. That cuts the lineage, so the plan
does not grow with the round number; keeps the job alive through lost
executors; and lets a stopped job resume after its last completed round.
The working set shrinks every round, so late rounds are cheap.

Every operator takes ``keys``: rows with different key values are separate
graphs (for example one per input file, or one per seed), all computed in
the same jobs.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphsets.functions.priority import beats, priority
from graphsets.operators.graph import EXCLUDED, MEMBER, UNDECIDED
from graphsets.operators.skew import endpoint_join, hot_threshold, hot_vertices
from graphsets.sources.workspace import delete, fresh_dir, join_path, read_text, write_text

DEFAULT_SEED = 42
DEFAULT_MAX_ROUNDS = 100
#: So many undecided vertices are sent to every task, which then filters its edges where they lie.
FEW = 1_000_000


class RoundLimitExceeded(RuntimeError):
    """Raised instead of returning a partial labelling."""


def _seed_column(seed) -> Column:
    return F.col(seed) if isinstance(seed, str) else F.lit(int(seed))


def priorities(vertices: DataFrame, seed=DEFAULT_SEED, round_no: int = 1, hasher: str = "md5") -> DataFrame:
    """Each vertex's priority in ``round_no``: ``(keys..., id, priority)``."""
    return vertices.withColumn("priority", priority(F.col("id"), _seed_column(seed), round_no, hasher))


def contests(edges: DataFrame, keys: Sequence[str], seed, round_no: int, hasher: str) -> DataFrame:
    """Each edge with its higher-ranked end as ``winner`` and the other as ``loser``."""
    keys = list(keys)
    s = _seed_column(seed)
    p_src = priority(F.col("src"), s, round_no, hasher)
    p_dst = priority(F.col("dst"), s, round_no, hasher)
    src_wins = beats(p_src, F.col("src"), p_dst, F.col("dst"))
    # Both columns come from one expression: two would hash the ends once each, and again in every
    # filter on them.
    src_first, dst_first = (
        F.struct(F.col(a).alias("winner"), F.col(b).alias("loser")) for a, b in (("src", "dst"), ("dst", "src"))
    )
    return edges.select(*keys, F.inline(F.array(F.when(src_wins, src_first).otherwise(dst_first))))


def losers(edges: DataFrame, keys: Sequence[str], seed, round_no: int, hasher: str) -> DataFrame:
    """Distinct vertices that lose at least one edge contest: ``(keys..., id)``."""
    keys = list(keys)
    c = contests(edges, keys, seed, round_no, hasher)
    return c.select(*keys, F.col("loser").alias("id")).distinct()


def local_maxima(
    edges: DataFrame,
    undecided: DataFrame,
    keys: Sequence[str] = (),
    seed=DEFAULT_SEED,
    round_no: int = 1,
    hasher: str = "md5",
) -> DataFrame:
    """Undecided vertices that outrank every undecided neighbour: ``(keys..., id)``.

    ``edges`` must be distinct loop-free pairs between undecided vertices
    (see :func:`graphsets.operators.graph.undirected_edges`). A vertex with
    no undecided neighbour always qualifies.
    """
    keys = list(keys)
    lost = losers(edges, keys, seed, round_no, hasher)
    return undecided.select(*keys, "id").join(lost, [*keys, "id"], "left_anti")


def exclude_neighbors(
    edges: DataFrame,
    winners: DataFrame,
    keys: Sequence[str] = (),
    seed=DEFAULT_SEED,
    round_no: int = 1,
    hasher: str = "md5",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Distinct vertices adjacent to a round's winners: ``(keys..., id)``.

    A winner outranks every neighbour, so its neighbours are exactly the
    losers of the contests it wins; the join runs on the winning end.
    """
    keys = list(keys)
    c = contests(edges, keys, seed, round_no, hasher)
    won = endpoint_join(c, "winner", winners.select(*keys, "id"), "left_semi", hot, keys)
    return won.select(*keys, F.col("loser").alias("id")).distinct()


@dataclass
class MisResult:
    """Outcome of :func:`maximal_independent_set`."""

    spark: SparkSession
    state_dir: str
    keys: tuple[str, ...]
    rounds: int
    vertex_count: int
    elapsed_ms: int
    round_ms: list[int] = field(default_factory=list)
    base_dir: str = ""

    def finish(self) -> None:
        """Record that the labels are stored elsewhere: the next run on this state folder starts afresh."""
        base = _RoundStore(self.spark, self.base_dir)
        base.write_meta(base.meta() | {"finished": True})

    @property
    def labels(self) -> DataFrame:
        """Every vertex with its state and deciding round: ``(keys..., id, state, decided_round)``."""
        keys = list(self.keys)
        if self.rounds == 0:
            return self._decisions_schema_empty()
        decided = self.spark.read.parquet(join_path(self.state_dir, "status"))
        decided = decided.where((F.col("round") >= 1) & (F.col("round") <= self.rounds) & (F.col("state") != UNDECIDED))
        return decided.select(
            *keys,
            F.col("id").cast("long").alias("id"),
            F.col("state").cast("int").alias("state"),
            F.col("round").cast("int").alias("decided_round"),
        )

    def _decisions_schema_empty(self) -> DataFrame:
        key_fields = [T.StructField(k, T.StringType()) for k in self.keys]
        schema = T.StructType(
            key_fields
            + [
                T.StructField("id", T.LongType()),
                T.StructField("state", T.IntegerType()),
                T.StructField("decided_round", T.IntegerType()),
            ]
        )
        return self.spark.createDataFrame([], schema)

    def trace(self) -> DataFrame:
        """Undecided vertices after each iteration: ``(keys..., iteration, undecided, elapsed_ms)``.

        Per graph, with ``R`` its number of working rounds, iterations run
        from 1 to ``R + 1``; the last is the pass that finds nothing left,
        so the final two rows hold 0. An empty graph gives one row.
        ``elapsed_ms`` is the wall time of the round (shared by all graphs
        computed together).
        """
        keys = list(self.keys)
        timings = self.spark.createDataFrame(
            [(i + 1, ms) for i, ms in enumerate(self.round_ms)] or [(1, 0)],
            "iteration INT, elapsed_ms BIGINT",
        )
        if not keys and self.rounds == 0:
            return self.spark.createDataFrame([(1, 0, 0)], "iteration INT, undecided BIGINT, elapsed_ms BIGINT")
        per_round = self.labels.groupBy(*keys, F.col("decided_round").alias("iteration")).agg(
            F.count(F.lit(1)).alias("decided")
        )
        totals = per_round.groupBy(*keys).agg(
            F.sum("decided").alias("total"), F.max("iteration").alias("last_round")
        )
        grid = totals.select(
            *keys, "total", F.explode(F.sequence(F.lit(1), F.col("last_round") + 1)).alias("iteration")
        )
        rows = grid.join(per_round, [*keys, "iteration"], "left").fillna(0, ["decided"])
        running = Window.partitionBy(*keys).orderBy("iteration").rowsBetween(Window.unboundedPreceding, 0)
        undecided = F.col("total") - F.sum("decided").over(running)
        out = rows.select(*keys, F.col("iteration").cast("int").alias("iteration"), undecided.cast("long").alias("undecided"))
        return out.join(F.broadcast(timings), "iteration", "left").select(
            *keys, "iteration", "undecided", F.coalesce("elapsed_ms", F.lit(0)).cast("long").alias("elapsed_ms")
        )

    def summary(self) -> DataFrame:
        """Set size and convergence in one row per graph.

        ``(keys..., total_vertices, mis_vertices, mis_pct, rounds, iterations, elapsed_ms)``;
        ``mis_pct`` is 100 * members / vertices rounded half up, 0 for no vertices.
        """
        keys = list(self.keys)
        agg = self.labels.groupBy(*keys).agg(
            F.count(F.lit(1)).alias("total_vertices"),
            F.count_if(F.col("state") == MEMBER).alias("mis_vertices"),
            F.max("decided_round").alias("rounds"),
        )
        if not keys:
            zero = self.spark.createDataFrame([(0, 0, 0)], "total_vertices BIGINT, mis_vertices BIGINT, rounds INT")
            agg = agg.unionByName(zero).agg(
                F.sum("total_vertices").alias("total_vertices"),
                F.sum("mis_vertices").alias("mis_vertices"),
                F.max("rounds").alias("rounds"),
            )
        return agg.select(*keys, *summary_columns(self.elapsed_ms))


def percent_half_up(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to a whole number, halves up, as DOUBLE; 0 when whole is 0."""
    exact = F.try_divide(part.cast("decimal(38,0)") * F.lit(100), whole.cast("decimal(38,0)"))
    return F.coalesce(F.round(exact, 0).cast("double"), F.lit(0.0))


def summary_columns(elapsed_ms: int | Column) -> list[Column]:
    """Summary columns over ``total_vertices``, ``mis_vertices`` and ``rounds``."""
    elapsed = elapsed_ms if isinstance(elapsed_ms, Column) else F.lit(int(elapsed_ms))
    rounds = F.coalesce(F.col("rounds"), F.lit(0)).cast("int")
    return [
        F.col("total_vertices").cast("long").alias("total_vertices"),
        F.col("mis_vertices").cast("long").alias("mis_vertices"),
        percent_half_up(F.col("mis_vertices"), F.col("total_vertices")).alias("mis_pct"),
        rounds.alias("rounds"),
        (rounds + 1).cast("int").alias("iterations"),
        elapsed.cast("long").alias("elapsed_ms"),
    ]


class _RoundStore:
    """Parquet tables holding a computation's progress, one folder per round."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.edge_tables: list[str] = []  # written by this run

    def path(self, *parts: str) -> str:
        return join_path(self.root, *parts)

    def write(self, df: DataFrame, *parts: str) -> DataFrame:
        target = self.path(*parts)
        df.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    def write_observed(self, df: DataFrame, metrics: dict[str, Column], *parts: str) -> tuple[DataFrame, dict]:
        """Write ``df`` and gather ``metrics`` over it in the same job."""
        obs = Observation()
        observed = df.observe(obs, *[expr.alias(name) for name, expr in metrics.items()])
        written = self.write(observed, *parts)
        values = obs.get
        return written, {name: int(values[name] or 0) for name in metrics}

    def write_edges(self, edges: DataFrame, round_no: int) -> DataFrame:
        """Store the distinct pairs left after ``round_no`` (round 0: all pairs of the input).

        Each leads from the end that wins the next round to the one that loses it.
        """
        self.edge_tables.append(self.path("edges", f"round={round_no}"))
        return self.write(edges, "edges", f"round={round_no}")

    def edges(self, round_no: int) -> DataFrame:
        """The loop-free pairs stored by :meth:`write_edges`."""
        return self.spark.read.parquet(self.path("edges", f"round={round_no}")).where(F.col("src") != F.col("dst"))

    def drop_edges(self) -> None:
        """Delete the edge tables that this run wrote."""
        for table in self.edge_tables:
            delete(self.spark, table)
        self.edge_tables = []

    def active_vertices(self, round_no: int, keys: list[str]) -> DataFrame:
        """Vertices still undecided after ``round_no``."""
        status = self.spark.read.parquet(self.path("status", f"round={round_no}"))
        return status.where(F.col("state") == UNDECIDED).select(*keys, "id")

    def meta(self) -> dict | None:
        text = read_text(self.spark, self.path("meta.json"))
        return json.loads(text) if text else None

    def write_meta(self, meta: dict) -> None:
        write_text(self.spark, self.path("meta.json"), json.dumps(meta, sort_keys=True))

    def progress(self) -> list[tuple[int, int]]:
        """Undecided vertices and elapsed milliseconds of each completed round, from round 0."""
        done = []
        while text := read_text(self.spark, self.path("progress", f"{len(done)}.json")):
            done.append(tuple(json.loads(text)))
        return done

    def commit(self, round_no: int, undecided: int, elapsed_ms: int) -> None:
        write_text(self.spark, self.path("progress", f"{round_no}.json"), json.dumps([undecided, elapsed_ms]))


def fingerprint_columns(columns: Sequence[str]) -> list[Column]:
    """Aggregates that tell tables with these columns apart; the order of the rows does not matter."""
    digest = F.xxhash64(*columns)
    return [F.count(F.lit(1)).alias("n"), F.bit_xor(digest).alias("all"), F.sum(F.pmod(digest, F.lit(65_521))).alias("sum")]


def fingerprint(rows: DataFrame) -> list[int]:
    """Row count and hash totals of ``rows``."""
    return [int(total or 0) for total in rows.agg(*fingerprint_columns(rows.columns)).first()]


def _between(edges: DataFrame, vertices: DataFrame, hot: DataFrame | None, keys: list[str]) -> DataFrame:
    """The edges with both ends in ``vertices``."""
    kept = endpoint_join(edges, "src", vertices, "left_semi", hot, keys)
    return endpoint_join(kept, "dst", vertices, "left_semi", hot, keys)


def maximal_independent_set(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    *,
    keys: Sequence[str] = (),
    seed=DEFAULT_SEED,
    hasher: str = "md5",
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    state_dir: str | None = None,
    resume: bool = True,
    stop_after: int | None = None,
    input_id: str = "",
    input_fingerprint: list[int] | None = None,
    distinct_pairs: bool = False,
    ranked: bool = False,
) -> MisResult:
    """Compute a maximal independent set of every graph in ``edges``.

    ``edges`` holds ``(keys..., src, dst)`` rows, treated as undirected;
    repeated, reversed and self-loop rows add nothing. ``vertices``
    optionally adds ``(keys..., id)`` rows not on any edge (they join in
    round 1). Input states are ignored: every vertex starts undecided.

    ``seed`` is an integer or the name of a key column holding each graph's
    seed. ``hasher`` is ``md5`` (checkable anywhere) or ``xxhash64``
    (faster). The state folder defaults to a fresh folder under the
    session's work directory; when ``resume`` is true and the folder holds
    completed rounds of the same computation on the same rows, the run
    continues after the last one, until :meth:`MisResult.finish` is called.
    ``input_fingerprint`` tells the rows apart if the caller has taken one
    already; else they are read for it. ``stop_after`` ends the run early after that round (to stage a restart);
    the result is then partial. ``distinct_pairs`` promises that ``edges``
    holds each pair once, the smaller id first. With ``ranked``, every edge
    leads from its higher-ranked end to the other, and that ranking holds in
    all rounds: a vertex is then a member exactly when no higher-ranked
    neighbour is one. Raises :class:`RoundLimitExceeded` if vertices remain
    after ``max_rounds``.
    """
    spark = edges.sparkSession
    keys = tuple(keys)
    key_list = list(keys)
    # The state folder names its current generation of round tables; a fresh
    # start opens a new one, so tables left by another computation are never
    # mixed in.
    base = _RoundStore(spark, state_dir or fresh_dir(spark, "mis"))
    meta = {"seed": str(seed), "hasher": hasher, "keys": key_list, "input": input_id, "ranked": ranked, "edges_lead": "winner to loser"}
    done = []
    if state_dir is not None:
        meta["edges"] = input_fingerprint or fingerprint(edges.select(*key_list, "src", "dst"))
        meta["vertices"] = fingerprint(vertices.select(*key_list, "id")) if vertices is not None else None
        previous = base.meta() if resume else None
        if previous and not previous["finished"] and all(previous.get(k) == v for k, v in meta.items()):
            store = _RoundStore(spark, base.path("runs", previous["generation"]))
            done = store.progress()
    if not done:
        generation = uuid.uuid4().hex
        base.write_meta(meta | {"generation": generation, "finished": False})
        store = _RoundStore(spark, base.path("runs", generation))
    started = time.perf_counter()

    def played(pairs: DataFrame, in_round: int) -> DataFrame:
        """The pairs, each leading from the end that wins ``in_round`` to the other."""
        if ranked:
            return pairs
        ends = F.col("winner").alias("src"), F.col("loser").alias("dst")
        return contests(pairs, key_list, seed, in_round, hasher).select(*key_list, *ends)

    hot = first_lost = None
    if done:
        round_no = len(done) - 1
        vertex_count, undecided = done[0][0], done[-1][0]
        active_v = store.active_vertices(round_no, key_list)
        active_e = store.edges(round_no) if undecided else None
    else:
        # One pass over the input: its distinct unordered pairs, self-loops kept
        # so that vertices whose only edges are loops remain vertices.
        pairs = edges.select(*key_list, "src", "dst")
        if ranked:
            pairs = pairs.distinct()
        elif not distinct_pairs:
            lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
            pairs = edges.select(*key_list, lo.alias("src"), hi.alias("dst")).distinct()
        staged = store.write_edges(played(pairs, 1), 0)
        # One grouping of the edge ends tells the vertices, their degrees and who loses round 1.
        proper = F.coalesce(F.col("src") != F.col("dst"), F.lit(False))
        ends = [
            F.struct(F.col(end).alias("id"), proper.cast("long").alias("degree"), (proper & F.lit(end == "dst")).alias("lost"))
            for end in ("src", "dst")
        ]
        ids = staged.select(*key_list, F.inline(F.array(*ends)))
        if vertices is not None:
            alone = vertices.select(*key_list, "id", F.lit(0).cast("long").alias("degree"), F.lit(False).alias("lost"))
            ids = ids.unionByName(alone)
        first = ids.groupBy(*key_list, "id").agg(F.sum("degree").alias("degree"), F.bool_or("lost").alias("lost"))
        first = first.withColumn("state", F.lit(UNDECIDED).cast("int"))
        metrics = {"undecided": F.count(F.lit(1)), "ends": F.sum("degree"), "most": F.max("degree")}
        written, counts = store.write_observed(first, metrics, "status", "round=0")
        round_no, vertex_count, undecided = 0, counts["undecided"], counts["undecided"]
        active_v = written.select(*key_list, "id")
        first_lost = written.where("lost").select(*key_list, "id")
        threshold = hot_threshold(counts["ends"] // 2)
        if counts["most"] >= threshold:
            hot = written.where(F.col("degree") >= threshold).select(*key_list, "id")
        active_e = staged.where(F.col("src") != F.col("dst"))
        store.commit(0, undecided, int((time.perf_counter() - started) * 1000))
    round_ms = [elapsed for _, elapsed in done[1:]]
    if done and undecided:
        hot = hot_vertices(active_e, key_list)

    while undecided > 0:
        if stop_after is not None and round_no >= stop_after:
            break
        round_no += 1
        if round_no > max_rounds:
            raise RoundLimitExceeded(f"{undecided} vertices still undecided after {max_rounds} rounds")
        t0 = time.perf_counter()
        if first_lost is not None:
            lost, first_lost = first_lost, None
        else:
            lost = active_e.select(*key_list, F.col("dst").alias("id")).distinct().persist()
        # A winner never loses, so the excluded vertices are the losers of
        # contests whose winning end lost nowhere: one anti join on the
        # winner, no separate winner table.
        won = endpoint_join(active_e, "src", lost, "left_anti", hot, key_list)
        excluded = won.select(*key_list, F.col("dst").alias("id")).distinct()
        # Every undecided vertex, tagged by whether it lost and whether it was
        # excluded; one grouping instead of a join per tag.
        tagged = (
            active_v.select(*key_list, "id", F.lit(0).alias("lost"), F.lit(0).alias("excluded"))
            .unionByName(lost.select(*key_list, "id", F.lit(1).alias("lost"), F.lit(0).alias("excluded")))
            .unionByName(excluded.select(*key_list, "id", F.lit(1).alias("lost"), F.lit(1).alias("excluded")))
        )
        flags = tagged.groupBy(*key_list, "id").agg(F.max("lost").alias("lost"), F.max("excluded").alias("excluded"))
        status = flags.select(
            *key_list,
            "id",
            F.when(F.col("lost") == 0, F.lit(MEMBER))
            .when(F.col("excluded") == 1, F.lit(EXCLUDED))
            .otherwise(F.lit(UNDECIDED))
            .cast("int")
            .alias("state"),
        )
        written, counts = store.write_observed(
            status, {"undecided": F.count_if(F.col("state") == UNDECIDED)}, "status", f"round={round_no}"
        )
        lost.unpersist()
        undecided = counts["undecided"]
        if undecided > 0:
            active_v = written.where(F.col("state") == UNDECIDED).select(*key_list, "id")
            few = active_v if undecided > FEW else F.broadcast(active_v)
            between = _between(active_e, few, None if undecided <= FEW else hot, key_list)
            active_e = store.write_edges(played(between, round_no + 1), round_no)
        elapsed = int((time.perf_counter() - t0) * 1000)
        store.commit(round_no, undecided, elapsed)
        round_ms.append(elapsed)

    if undecided == 0:
        store.drop_edges()
    round_ms.append(0)  # the pass that finds nothing left
    return MisResult(
        spark=spark,
        state_dir=store.root,
        keys=keys,
        rounds=round_no,
        vertex_count=vertex_count,
        elapsed_ms=int((time.perf_counter() - started) * 1000) + sum(elapsed for _, elapsed in done),
        round_ms=round_ms,
        base_dir=base.root,
    )
