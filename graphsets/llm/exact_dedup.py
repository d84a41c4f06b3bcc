"""Removing exact repeats with an index over the digests of an earlier part of the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.llm.common import read_table, stage
from graphsets.llm.digest_index import DIGEST, DigestIndex

#: White space that does not make two texts different.
IGNORED = "\t\n\x0b\f\r "


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without white space, as lower-case hex; a null text counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), IGNORED, "").cast("binary"), 256)


def _merge(found: pa.Table) -> pa.Table:
    """The groups of one range of digests: the history's, with new members, and the new ones."""
    digests = np.frombuffer(b"".join(found["digest"].to_pylist()), np.uint8).reshape(-1, DIGEST)
    old, n, fewer, ids = [found[name].to_numpy() for name in ("old", "n", "fewer", "id")]
    new = ~old
    old_n, old_fewer, old_ids = n[old], fewer[old], ids[old]
    at = DigestIndex(digests[old]).find(digests[new])
    known = np.flatnonzero(new)[at >= 0]
    at = at[at >= 0]
    old_n[at] += n[known]
    wins = (fewer[known] < old_fewer[at]) | ((fewer[known] == old_fewer[at]) & (ids[known] < old_ids[at]))
    old_ids[at[wins]] = ids[known][wins]
    new[known] = False
    merged = np.concatenate([digests[old], digests[new]])
    return pa.table(
        {
            "digest": pa.array([row.tobytes() for row in merged], pa.binary()),
            "group_size": np.concatenate([old_n, n[new]]),
            "keep_id": np.concatenate([old_ids, ids[new]]),
        }
    )


def exact_duplicates(
    docs: DataFrame,
    is_history: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    digests_per_index: int = 100_000,
) -> DataFrame:
    """Group equal texts and say which row of each group stays.

    ``is_history`` marks the rows that an earlier load brought. Their distinct digests go into
    minimal perfect hash indexes, one per range of digests, whose slots lead to the winner of
    each digest. The other rows' digests are looked up there: a member joins the old group, and
    the rest form groups among themselves. Digests are made distinct before any lookup, so a
    group of copies may be of any size.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without white space). The longest original text stays (in code
    points), then the smallest id. Null texts count as empty. Ids are whole numbers; a null id
    loses to any other. Where the winner's id is repeated in its group, all those rows are kept.
    """
    last = F.lit(2**63 - 1)
    rows = stage(
        docs.select(
            F.coalesce(F.col(doc_id).cast("long"), last).alias("id"),
            F.unhex(text_digest(F.col(text))).alias("digest"),
            F.coalesce(F.char_length(text), F.lit(0)).alias("n_chars"),
            F.coalesce(is_history, F.lit(False)).alias("old"),
        ),
        "digests",
    )
    # Of each part's rows with a digest: how many, and the longest text's fewest-first rank and id.
    best = F.min(F.struct((-F.col("n_chars")).alias("fewer"), "id"))
    found = rows.groupBy("digest", "old").agg(F.count("*").alias("n"), best.alias("best"))
    part = F.pmod(F.xxhash64("digest"), F.lit(1 + rows.count() // digests_per_index))
    groups = (
        found.select("digest", "old", "n", "best.fewer", "best.id", part.alias("part"))
        .groupBy("part")
        .applyInArrow(_merge, "digest binary, group_size long, keep_id long")
    )
    return rows.join(groups, "digest").select(
        F.nullif("id", last).alias(doc_id),
        F.nullif("keep_id", last).alias("keep_id"),
        "group_size",
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def deduplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, taking the lower half of the ids as history."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    return exact_duplicates(docs, F.col("doc_id") <= F.lit(middle))
