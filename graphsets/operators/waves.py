"""Splitting a graph into waves: independent sets that follow one another until nobody is left.

Wave 1 is a maximal independent set of the graph, and each later wave one of
what the earlier waves leave. So neighbours are never in one wave, and a
vertex of wave ``k`` has a neighbour in every wave before.

All waves are filled at the same time. In each round every vertex left asks
for the first wave that none of its settled neighbours is in. Where
neighbours ask for the same wave, only the highest-ranked one gets it; the
others ask again in the next round. As settled vertices never move, every
earlier wave of a vertex holds one of its neighbours for good. Well-connected
vertices rank first: they are the hardest to place, and once they are
settled most edges are done with. That takes about as many rounds as there
are waves, instead of several rounds for each wave.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from graphsets.functions.priority import priority
from graphsets.operators.graph import degrees, endpoints, undirected_edges
from graphsets.operators.mis import DEFAULT_SEED, RoundLimitExceeded
from graphsets.operators.skew import endpoint_join, hot_vertices
from graphsets.sources.workspace import delete, fresh_dir, join_path


def rank(degree: str, vertex: str, seed: int, hasher: str) -> Column:
    """A sort key: vertices with more neighbours first, then by seeded priority, then by id."""
    return F.struct(F.col(degree), priority(F.col(vertex), seed, 1, hasher), F.col(vertex))


def edges_by_degree(
    pairs: DataFrame, keys: Sequence[str] = (), seed: int = DEFAULT_SEED, hasher: str = "md5", hot: DataFrame | None = None
) -> DataFrame:
    """The distinct ``pairs`` of different vertices, each leading from its higher-ranked end to the other."""
    keys = list(keys)
    counts = degrees(pairs, keys)
    for end in ("src", "dst"):
        pairs = endpoint_join(pairs, end, counts.withColumnRenamed("degree", f"{end}_degree"), "inner", hot, keys)
    above = rank("src_degree", "src", seed, hasher) > rank("dst_degree", "dst", seed, hasher)
    ends = [F.when(above, F.col(a)).otherwise(F.col(b)).alias(name) for name, a, b in (("src", "src", "dst"), ("dst", "dst", "src"))]
    return pairs.select(*keys, *ends)


def independent_waves(
    edges: DataFrame,
    keys: Sequence[str] = (),
    seed: int = DEFAULT_SEED,
    hasher: str = "xxhash64",
    max_rounds: int = 1000,
) -> DataFrame:
    """The wave of every vertex, from 1: ``(keys..., id, wave)``.

    Repeated, reversed and self-loop rows add nothing; a vertex without neighbours is in wave 1.
    The result depends only on the edges, the seed and the hasher. Raises
    :class:`graphsets.operators.mis.RoundLimitExceeded` if vertices remain after ``max_rounds``.
    """
    keys = list(keys)
    spark = edges.sparkSession
    root = fresh_dir(spark, "waves")

    def store(rows: DataFrame, round_no: int, name: str) -> DataFrame:
        path = join_path(root, name, f"round={round_no}")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    pairs = store(undirected_edges(edges, keys), 0, "pairs")
    hot = hot_vertices(pairs, keys)
    live = store(edges_by_degree(pairs, keys, seed, hasher, hot), 0, "live")
    waiting = endpoints(edges, keys).withColumn("taken", F.array().cast("array<int>"))
    left, round_no = 1, 0
    while left:
        round_no += 1
        if round_no > max_rounds:
            raise RoundLimitExceeded(f"{left} vertices still without a wave after {max_rounds} rounds")
        free = F.array_min(F.array_except(F.sequence(F.lit(1), F.size("taken") + 1), "taken"))
        asking = store(waiting.withColumn("wave", free), round_no, "asking")

        def with_ends(columns: list[str]) -> DataFrame:
            """The live edges with these columns of both ends."""
            out = live
            for end in ("src", "dst"):
                own = answered.select(*keys, "id", *[F.col(c).alias(f"{end}_{c}") for c in columns])
                out = endpoint_join(out, end, own, "inner", hot, keys)
            return out

        answered = asking
        refused = with_ends(["wave"]).where("src_wave = dst_wave").select(*keys, F.col("dst").alias("id")).distinct()
        count = Observation()
        answers = asking.join(refused.withColumn("refused", F.lit(True)), [*keys, "id"], "left").fillna(False, ["refused"])
        answered = store(answers.observe(count, F.count_if("refused").alias("left")), round_no, "answered")
        left = count.get["left"]
        if left:
            # Read by three steps below; edges between settled ends have nothing to tell any more.
            seen = store(with_ends(["wave", "refused"]).where("src_refused OR dst_refused"), round_no, "live")
            news = [
                seen.where(f"{end}_refused AND NOT {other}_refused").select(*keys, F.col(end).alias("id"), F.col(f"{other}_wave").alias("wave"))
                for end, other in (("src", "dst"), ("dst", "src"))
            ]
            # Distinct waves, not neighbours, are gathered: a hub learns of few.
            heard = news[0].unionByName(news[1]).groupBy(*keys, "id").agg(F.collect_set("wave").alias("heard"))
            taken = F.array_union("taken", F.coalesce("heard", F.array().cast("array<int>")))
            waiting = answered.where("refused").join(heard, [*keys, "id"], "left").select(*keys, "id", taken.alias("taken"))
            live = seen.where("src_refused AND dst_refused").select(*keys, "src", "dst")
    stored = spark.read.schema(answered.schema).parquet(join_path(root, "answered"))
    for done in ("pairs", "live", "asking"):
        delete(spark, join_path(root, done))
    return stored.where("NOT refused").select(*keys, "id", "wave")
