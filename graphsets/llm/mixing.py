"""Mixing sources to target weights.

Each source's documents form blocks of equal size. As in proportionate-fair (Pfair) scheduling,
a source that is due ``n`` of the ``length`` blocks of a cycle gets its block ``k`` released at
slot ``floor(k * length / n)`` and due by slot ``ceil((k + 1) * length / n)``. Taking the
released block with the earliest deadline at every slot keeps each source within one block of
its target share at every point of the cycle.

Cycles are independent of each other, and all cycles between two sources running out are alike.
So only a few small schedules are computed, and every document finds its place by a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.llm.common import hash_range, prefix_sums, read_table, with_columns

#: Target shares of the corpus's sources: the large general crawl, curated sites, and the rest.
SOURCE_WEIGHTS = {"src0": 8} | {f"src{i}": 2 for i in range(1, 10)} | {f"src{i}": 1 for i in range(10, 20)}

#: Picks, slot by slot, the released block with the earliest deadline. ``due`` lists the streams
#: of the cycle with their numbers of blocks; the result lists (stream, nth) in order of slots.
_EARLIEST_DEADLINE_FIRST = """
aggregate(
  sequence(0, length - 1),
  named_struct('done', transform(due, d -> 0), 'picks', cast(array() as array<struct<stream: int, nth: int>>)),
  (state, slot) -> transform(
    array(array_min(filter(
      transform(due, (d, i) -> named_struct(
        'deadline', ((state.done[i] + 1) * length + d.n - 1) div d.n,
        'i', i, 'stream', d.stream, 'nth', state.done[i],
        'released', state.done[i] < d.n and (state.done[i] * length) div d.n <= slot)),
      d -> d.released))),
    best -> named_struct(
      'done', transform(state.done, (n, i) -> if(i = best.i, n + 1, n)),
      'picks', concat(state.picks, array(named_struct('stream', best.stream, 'nth', best.nth)))))[0],
  state -> state.picks)
"""


def _cycle_starts(blocks: list[int], quotas: list[int]) -> list[int]:
    """The cycles from which on another number of blocks is due from some stream.

    That changes only where a stream runs out: at most twice per stream, and at the first cycle.
    """
    return sorted({0, *(b // q + k for b, q in zip(blocks, quotas) for k in (0, 1))})


def _schedules(spark: SparkSession, blocks: list[int], quotas: list[int]) -> DataFrame:
    """The slot of every block, for each kind of cycle: up to its quota is due from each stream."""
    kinds = []
    for start in _cycle_starts(blocks, quotas):
        due = [min(q, max(0, b - start * q)) for b, q in zip(blocks, quotas)]
        if sum(due):
            taken = sum(min(b, start * q) for b, q in zip(blocks, quotas))
            streams = ", ".join(f"named_struct('stream', {s}, 'n', {n})" for s, n in enumerate(due) if n)
            kinds.append(f"named_struct('start', {start}L, 'taken', {taken}L, 'length', {sum(due)}, 'due', array({streams}))")
    return (
        spark.range(1)
        .select(F.expr(f"inline(array({', '.join(kinds)}))"))
        .select("start", "taken", "length", F.posexplode(F.expr(_EARLIEST_DEADLINE_FIRST)).alias("slot", "pick"))
        .select("start", "taken", "length", "slot", "pick.stream", "pick.nth")
    )


def mix_sources(
    docs: DataFrame,
    weights: dict[str, int],
    rest_weight: int = 1,
    source: str = "source",
    doc_id: str = "doc_id",
    block_rows: int = 4,
) -> DataFrame:
    """Give every document its place in a mix that follows ``weights``.

    Adds ``stream`` (the source's number in ``weights``; null and unlisted sources share the last
    one, with ``rest_weight``), ``block`` (the place of the document's block in the mix, gapless
    from 0) and ``block_row`` (its place in the block). Reading by ``block`` and ``block_row``
    gives the mix: over any prefix of a cycle each source is less than one block away from its
    share. Weights are whole numbers of blocks per cycle, at least 1.

    All rows are kept. When a source runs out, the others share the rest by their weights.
    Inside a source, rows come in a fixed pseudo-random order of their ids; repeated rows are
    placed one after the other. A column already named like an added one is replaced. An empty
    table gives an empty result.
    """
    names = list(weights)
    quotas = [*weights.values(), rest_weight]
    if min(quotas) < 1:
        raise ValueError("every weight must be at least 1")
    listed = F.array_position(F.array(*[F.lit(n) for n in names]), F.col(source).cast("string")) if names else F.lit(0)
    stream = F.when(F.coalesce(listed, F.lit(0)) > 0, listed - 1).otherwise(F.lit(len(names))).cast("int")
    rows = docs.select(F.struct("*").alias("row"), stream.alias("stream"), F.col(doc_id).alias("id"))

    counted = {r["stream"]: r["count"] for r in rows.groupBy("stream").count().collect()}  # one row per weight
    blocks = [-(-counted.get(s, 0) // block_rows) for s in range(len(quotas))]
    if not any(blocks):
        return with_columns(rows, "row", stream=F.col("stream"), block=F.lit(0).cast("long"), block_row=F.lit(0))

    ranked = prefix_sums(rows, hash_range("id"), ["id"], {"rank": F.lit(1)}, within=["stream"])
    quota = F.element_at(F.array(*[F.lit(q) for q in quotas]), F.col("stream") + 1)
    nth_block = F.expr(f"rank div {block_rows}")
    schedules = _schedules(docs.sparkSession, blocks, quotas)
    starts = F.array(*[F.lit(s).cast("long") for s in _cycle_starts(blocks, quotas)])
    placed = (
        ranked.withColumn("quota", quota)
        .withColumn("nth_block", nth_block)
        .withColumn("cycle", F.expr("nth_block div quota"))
        .withColumn("nth", F.expr("cast(nth_block % quota as int)"))
        .withColumn("start", F.array_max(F.filter(starts, lambda s: s <= F.col("cycle"))))
        # At most (2 * sources + 1) cycles of blocks, whatever the corpus holds.
        .join(F.broadcast(schedules), ["start", "stream", "nth"])
    )
    return with_columns(
        placed,
        "row",
        stream=F.col("stream"),
        block=F.expr("taken + (cycle - start) * length + slot"),
        block_row=F.expr(f"cast(rank % {block_rows} as int)"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a training mix of the corpus's sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs, SOURCE_WEIGHTS)
