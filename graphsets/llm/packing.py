"""Packing tokenised documents into fixed-length sequences with little padding.

A document longer than a window is cut into full windows and a rest. The rests' lengths form a
histogram; combinations of up to three lengths that fill a window are enumerated, and
non-negative least squares finds how often to use each one so that together they use up the
histogram. Rounded down, that plan seats most rests. What it leaves over is laid end to end and
cut at every window, so those windows are full as well.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphsets.llm.common import RANGES, hash_range, prefix_sums, read_table, stage
from graphsets.llm.nnls import nnls
from graphsets.llm.tokens import word_tokens

#: Ends every document.
END_ID = 2
#: Lengths are planned in steps of a window's 256th part; each seat of a plan may waste one step.
STEPS = 256
#: Where documents have an order, about so many rests next to each other are seated together.
ROUND_RESTS = 2000


def tokenize(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", position: str | None = None
) -> DataFrame:
    """Each document's ids as little-endian unsigned 32-bit numbers, ending in ``END_ID``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read. The column
    ``position``, if given, is carried along under that name.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(tokenizer, END_ID)
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                part = batch.slice(first, 1000)
                ids = encoder.encode(part.column(1))
                tokens = pc.divide(pc.binary_length(ids), 4).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), ids, tokens, *part.columns[2:]], names)

    names = ["id", "ids", "tokens"] + ["position"] * bool(position)
    carried = [F.col(position).cast("long").alias("position")] if position else []
    schema = "id long, ids binary, tokens long" + ", position long" * bool(position)
    return docs.select(F.col(doc_id).cast("long"), text, *carried).mapInArrow(encode, schema)


def plan_seats(histogram: dict[int, int]) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths (in steps) that fill a window, each with its number of uses.

    No length is used more often than ``histogram`` has it.
    """
    shapes = [(STEPS,)]
    shapes += [(a, STEPS - a) for a in range(1, STEPS // 2 + 1)]
    shapes += [(a, b, STEPS - a - b) for a in range(1, STEPS // 3 + 1) for b in range(a, (STEPS - a) // 2 + 1)]
    shapes = [shape for shape in shapes if all(length in histogram for length in shape)]
    if not shapes:
        return []
    uses = np.zeros((STEPS, len(shapes)))
    for column, shape in enumerate(shapes):
        np.add.at(uses[:, column], np.array(shape) - 1, 1)
    wanted = np.array([histogram.get(length, 0) for length in range(1, STEPS + 1)], float)
    repeats = nnls(uses, wanted / wanted.sum()) * wanted.sum()
    left, plan = wanted.copy(), []
    for column in np.argsort(-repeats):
        used = uses[:, column] > 0
        times = int(min(np.floor(repeats[column] + 1e-6), np.floor((left[used] / uses[used, column]).min())))
        if times > 0:
            left -= times * uses[:, column]
            plan.append((shapes[column], times))
    return plan


def _seats(spark: SparkSession, plan: list[tuple[tuple[int, ...], int]]) -> DataFrame:
    """For each length, which ranks among its rests sit in which run of sequences."""
    given: dict[int, int] = {}
    first, rows = 0, []
    for shape, times in plan:
        for seat, length in enumerate(shape):
            start = given.get(length, 0)
            rows.append((length, start, start + times, first - start, seat))
            given[length] = start + times
        first += times
    return spark.createDataFrame(rows, "steps int, from_rank long, to_rank long, shift long, seat int")


def plan_pieces(lengths: DataFrame, window: int = 4096) -> DataFrame:
    """Cut documents into pieces and seat these in sequences of at most ``window`` tokens.

    ``lengths`` has ``id`` and ``tokens`` (at least 1). Returns ``id, start, length, sequence_id,
    offset``; pieces of a document don't overlap and cover it, and those of a sequence don't
    leave gaps. Only lengths move here, and only their histogram (256 rows) reaches the driver.

    If ``lengths`` has a ``position`` (whole numbers from 0, with few gaps), sequences hold documents
    that are near each other in that order, and are numbered by it.
    """
    spark = lengths.sparkSession
    ordered = "position" in lengths.columns
    if ordered:
        lengths = lengths.withColumn("position", F.coalesce("position", F.lit(0)))
        last = lengths.agg(F.max("position")).first()[0] or 0
    first_by = ["position"] if ordered else []

    def in_order(*otherwise: str) -> Column:
        """Deals rows to ranges, by position if there is one."""
        return F.floor(F.col("position") * (RANGES / (last + 1))).cast("int") if ordered else hash_range(*otherwise)

    full = lengths.where(F.col("tokens") >= window).withColumn("fulls", F.expr(f"tokens div {window}"))
    totals = full.agg(F.sum("fulls")).first()[0] or 0
    whole = prefix_sums(full, in_order("id", "tokens"), [*first_by, "id", "tokens"], {"first": F.col("fulls")}).select(
        "id", F.posexplode(F.expr("sequence(1L, fulls)")).alias("nth", "_"), "first"
    ).select(
        "id", (F.col("nth") * window).cast("long").alias("start"), F.lit(window).cast("long").alias("length"),
        (F.col("first") + F.col("nth")).alias("sequence_id"), F.lit(0).cast("long").alias("place"),
    )

    rests = lengths.select(
        "id",
        *first_by,
        F.expr(f"(tokens div {window}) * {window}").alias("start"),
        (F.col("tokens") % window).alias("length"),
    ).where("length > 0").withColumn("steps", F.ceil(F.col("length") * STEPS / window).cast("int"))
    ranked = stage(prefix_sums(rests, in_order("id", "length"), [*first_by, "id", "length"], {"rank": F.lit(1)}, ["steps"]), "rests")
    histogram = {row["steps"]: row["count"] for row in ranked.groupBy("steps").count().collect()}
    # All rounds follow one plan: each takes the next rests of every length.
    rounds = max(1, sum(histogram.values()) // ROUND_RESTS) if ordered else 1
    each = {steps: count // rounds for steps, count in histogram.items() if count >= rounds}
    plan = plan_seats(each)
    per_round = sum(times for _, times in plan)
    seats = _seats(spark, plan).join(  # at most 3 * 256 rows
        spark.createDataFrame(list(each.items()) or [(0, 1)], "steps int, each long"), "steps"
    )
    nth_round, rank = F.expr("rank div each"), F.expr("rank % each")
    here = (nth_round < rounds) & (rank >= F.col("from_rank")) & (rank < F.col("to_rank"))
    found = ranked.alias("r").join(F.broadcast(seats.withColumnRenamed("steps", "of")), (F.col("steps") == F.col("of")) & here, "left")
    seated = found.where("seat is not null").select(
        "id", "start", "length", (rank + F.col("shift") + nth_round * per_round + totals).alias("sequence_id"), F.col("seat").cast("long").alias("place")
    )

    first_free = totals + rounds * per_round
    loose = found.where("seat is null").select("id", *first_by, "start", "length")
    laid = prefix_sums(loose, in_order("id", "length"), [*first_by, "id", "length"], {"at": F.col("length")})
    cut = F.least("length", window - F.col("at") % window)
    both = F.filter(
        F.array(
            F.struct(F.col("start").alias("start"), cut.alias("length"), F.col("at").alias("at")),
            F.struct((F.col("start") + cut).alias("start"), (F.col("length") - cut).alias("length"), (F.col("at") + cut).alias("at")),
        ),
        lambda part: part["length"] > 0,
    )
    filled = laid.select("id", F.inline(both)).select(
        "id", "start", "length", (F.expr(f"at div {window}") + first_free).alias("sequence_id"), (F.col("at") % window).alias("place")
    )
    before = Window.partitionBy("sequence_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    pieces = whole.unionByName(seated).unionByName(filled).select(
        "id", "start", "length", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    )
    if not ordered:
        return pieces
    pieces = stage(pieces, "pieces")
    middles = pieces.join(lengths.select("id", "position"), "id").groupBy("sequence_id").agg(F.avg("position").alias("position"))
    numbers = prefix_sums(middles, in_order(), ["position", "sequence_id"], {"number": F.lit(1)}).drop("position")
    return pieces.join(numbers, "sequence_id").select("id", "start", "length", F.col("number").alias("sequence_id"), "offset")


def pack(
    docs: DataFrame,
    tokenizer: str,
    window: int = 4096,
    doc_id: str = "doc_id",
    text: str = "text",
    position: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    Returns one row per piece: the id, ``start`` (the document's tokens before it), ``length``,
    ``ids`` (its tokens, little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (its place there). A null or empty text is a document of its end token alone.
    Ids are whole numbers; rows that repeat an id, or have none, are packed as one document
    each, and an empty table gives no pieces. With ``position``, a column that numbers the documents,
    reading the sequences by their ids keeps that order but for small moves.
    """
    # Once stored, the row numbers are fixed and tell repeated ids apart.
    encoded = tokenize(docs, tokenizer, doc_id, text, position).withColumn("row", F.monotonically_increasing_id())
    tokens = stage(encoded, "tokens")
    pieces = plan_pieces(tokens.select(F.col("row").alias("id"), "tokens", *["position"] * bool(position)), window).withColumnRenamed("id", "row")
    return tokens.join(pieces, "row").select(
        F.col("id").alias(doc_id),
        "start",
        "length",
        F.expr("substring(ids, cast(4 * start + 1 as int), cast(4 * length as int))").alias("ids"),
        F.col("tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def pack_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, with a checksum of their ids.

    ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read_table(spark, data_dir, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
