"""Finding passages that documents share, word for word or nearly so.

Runs of eight words are hashed, and winnowing picks some of them as seeds: at least one in every
23 words, the same ones wherever a passage stands. Each later occurrence of a seed, and of two
neighbouring seeds, is matched with its first one, so a passage that a thousand documents share
makes a thousand matches, not a million pairs. Matches between two documents are chained and the
chains aligned.

The parts of a passage may first stand in different documents. Neighbouring seeds link such parts:
their first common occurrence is in a document that goes on from one part to the next.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphsets.llm.chaining import align, chains
from graphsets.llm.common import read_table, stage
from graphsets.llm.shingles import ngrams, word_hashes

#: Words in a seed, and runs of which the one with the least hash becomes a seed.
SEED, WINNOW = 8, 16
#: Beyond the first and last seed of a passage there may be nearly so many more of its words.
MARGIN = WINNOW + 4
#: Odd multiplier that joins the hashes of two seeds.
PAIR = np.uint64(0x9E3779B97F4A7C15)
#: Words passed between two seeds cost so much of a seed's worth.
GAP_COST = 0.1


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The seeds of each text and all pairs of neighbouring ones: their hashes and word positions.

    ``gap`` is the distance between the seeds of a pair, and 0 for a single seed.
    """
    for batch in batches:
        picked = []
        for words in word_hashes(batch.column(1)):
            if len(words) < SEED:
                picked.append(np.empty((3, 0), np.int64))
                continue
            runs = ngrams(words, SEED)
            windows = np.lib.stride_tricks.sliding_window_view(runs, min(WINNOW, len(runs)))
            at = np.unique(np.arange(len(windows)) + windows.argmin(axis=1))
            # Where a text goes on repeating itself, one seed is enough.
            at = at[np.append(True, runs[at][1:] != runs[at][:-1])]
            gaps = np.diff(at)
            pairs = (runs[at[:-1]] * PAIR + runs[at[1:]]) * PAIR + gaps.astype(np.uint64)
            hashes = np.concatenate([runs[at], pairs]).view(np.int64)
            picked.append(np.stack([hashes, np.append(at, at[:-1]), np.append(np.zeros_like(at), gaps)]))
        sizes = [p.shape[1] for p in picked]
        seeds, at, gaps = np.concatenate(picked or [np.empty((3, 0), np.int64)], axis=1)
        ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(picked)), sizes)))
        yield pa.RecordBatch.from_arrays([ids, pa.array(seeds), pa.array(at.astype(np.int32)), pa.array(gaps.astype(np.int32))], ["id", "seed", "at", "gap"])


def _chain(found: pa.Table) -> pa.Table:
    """The chains of all pairs of documents in one group."""
    ids, sources, at, there, gap = [found[name].to_numpy() for name in ("id", "source", "at", "there", "gap")]
    pair = gap > 0  # matches both of its seeds
    ids, sources = np.append(ids, ids[pair]), np.append(sources, sources[pair])
    at, there = np.append(at, (at + gap)[pair]), np.append(there, (there + gap)[pair])
    order = np.lexsort((there, at, sources, ids))
    ids, sources, at, there = ids[order], sources[order], at[order], there[order]
    once = np.append(True, (np.diff(ids) != 0) | (np.diff(sources) != 0) | (np.diff(at) != 0) | (np.diff(there) != 0))
    ids, sources, at, there = ids[once], sources[once], at[once], there[once]
    new = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (sources[1:] != sources[:-1])))
    out: dict[str, list] = {"id": [], "source": [], "at": [], "there": []}
    for start, stop in zip(new, np.append(new[1:], len(ids))):
        a, b = at[start:stop].astype(np.int64), there[start:stop].astype(np.int64)
        for chain in chains(a, b, SEED, GAP_COST):
            out["id"].append(ids[start])
            out["source"].append(sources[start])
            out["at"].append(a[chain].astype(np.int32))
            out["there"].append(b[chain].astype(np.int32))
    lists = pa.list_(pa.int32())
    return pa.table({n: pa.array(v, lists if n in ("at", "there") else pa.int64()) for n, v in out.items()})


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each span of a text, as 32-bit hashes."""
    for batch in batches:
        ids, starts, ends, parts = [], [], [], []
        for text_id, words, spans in zip(batch.column(0), word_hashes(batch.column(1)), batch.column(2)):
            short = words.astype(np.uint32)
            for span in spans.as_py():
                ids.append(text_id.as_py())
                starts.append(span["start"])
                ends.append(span["end"])
                parts.append(short[max(0, span["start"]) : span["end"]].tobytes())
        columns = [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(parts, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "start", "end", "words"])


def _align(words: pa.Array, others: pa.Array, at: pa.Array, there: pa.Array) -> pa.Array:
    """Where the alike part of a chain starts and ends, in words of the document."""
    out = []
    for a, b, x, y in zip(words, others, at, there):
        x, y = np.array(x.as_py()), np.array(y.as_py())
        from_x, from_y = max(0, x[0] - MARGIN), max(0, y[0] - MARGIN)
        a, b = np.frombuffer(a.as_py(), np.uint32), np.frombuffer(b.as_py(), np.uint32)
        first, last, alike = align(a, b, x - from_x, y - from_y, SEED)
        out.append({"first": first + from_x, "last": last + from_x, "alike": alike})
    return pa.array(out, pa.struct([("first", pa.int32()), ("last", pa.int32()), ("alike", pa.float64())]))


def shared_passages(
    docs: DataFrame,
    min_words: int = 50,
    similarity: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
    matches_per_group: int = 50_000,
) -> DataFrame:
    """Passages of at least ``min_words`` words that stand in an earlier document too.

    Documents count in the order of their ids. Returns a row per passage: the id, ``first_word`` and
    ``last_word`` (counted from 0; white space separates words), ``words``, and ``source_ids``, the
    earlier documents that it was matched with. A passage consists of one or more stretches, each of
    which stands in one of these documents with a share of ``similarity`` of its words the same, in
    the same order; neighbouring stretches have at least 8 words in common.

    The first document with a passage is never reported for it, nor is a passage that a document
    repeats within itself, nor a run of one repeated word. Null and short texts and rows without an id have no passages; rows that
    repeat an id count as the same document.
    """
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    seeds = stage(texts.mapInArrow(_seeds, "id long, seed long, at int, gap int"), "seeds")
    first = (
        seeds.groupBy("seed")
        .agg(F.min(F.struct("id", "at")).alias("first"), F.max("id").alias("last_id"))
        .where("last_id > first.id")
        .select("seed", F.col("first.id").alias("source"), F.col("first.at").alias("there"))
    )
    matches = stage(seeds.join(first, "seed").where("id > source").select("id", "source", "at", "there", "gap"), "matches")
    group = F.pmod(F.xxhash64("id", "source"), F.lit(1 + matches.count() // matches_per_group))
    chained = matches.groupBy(group.alias("group")).applyInArrow(_chain, "id long, source long, at array<int>, there array<int>")

    def around(positions: str) -> tuple[Column, Column]:
        return F.element_at(positions, 1) - MARGIN, F.element_at(positions, -1) + SEED + MARGIN

    start, stop = around("at")
    source_start, source_stop = around("there")
    found = stage(
        chained.where(F.size("at") > 1).select(
            "*", start.alias("start"), stop.alias("end"), source_start.alias("source_start"), source_stop.alias("source_end")
        ),
        "chains",
    )
    # Many chains lead to the same words of a much copied text: each text is cut up once.
    theirs = found.select(F.col("source").alias("id"), F.col("source_start").alias("start"), F.col("source_end").alias("end"))
    spans = found.select("id", "start", "end").union(theirs).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cut = stage(
        texts.join(spans, "id").dropDuplicates(["id"]).select("id", "text", "spans")
        .mapInArrow(_cut, "id long, start int, end int, words binary"),
        "words",
    )
    others = cut.toDF("source", "source_start", "source_end", "others")
    both = found.join(cut, ["id", "start", "end"]).join(others, ["source", "source_start", "source_end"])
    aligned = F.arrow_udf(_align, "struct<first: int, last: int, alike: double>")
    stretches = both.select("id", "source", aligned("words", "others", "at", "there").alias("found")).select("id", "source", "found.*").where(
        F.col("alike") >= similarity
    )
    # Stretches that share a seed's words make one passage; only its whole length counts.
    earlier = Window.partitionBy("id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.coalesce(F.col("first") + SEED > F.max("last").over(earlier), F.lit(True)).cast("int")
    upto = Window.partitionBy("id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    return (
        stretches.withColumn("begins", begins)
        .withColumn("passage", F.sum("begins").over(upto))
        .groupBy("id", "passage")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sort_array(F.collect_set("source")).alias("source_ids"))
        .where(F.col("last") - F.col("first") >= min_words)
        .select(
            F.col("id").alias(doc_id),
            F.col("first").alias("first_word"),
            (F.col("last") - 1).alias("last_word"),
            (F.col("last") - F.col("first")).alias("words"),
            "source_ids",
        )
    )


def find_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of 50 words or more that documents share with earlier ones."""
    return shared_passages(read_table(spark, data_dir, "documents"))
