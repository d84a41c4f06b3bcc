"""Joining texts whose word n-gram sets have a Jaccard similarity above a threshold.

MinHash signatures are cut into bands. Texts that agree on a whole band meet in that band's
bucket, where their full n-gram sets are compared; nothing is decided on signatures alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.llm.common import read_table, stage
from graphsets.llm.components import connected_components
from graphsets.llm.shingles import mix, ngrams, word_hashes

#: A bucket is compared in blocks of about so many n-grams and texts.
BLOCK_NGRAMS = 1_000_000
BLOCK_TEXTS = 1_000
_COLUMNS = 4096


def choose_bands(threshold: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band that find a pair at ``threshold`` with probability ``recall``.

    More rows make fewer needless comparisons, so the most rows that ``max_hashes`` allows win.
    """
    for rows in range(32, 0, -1):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)))
        if bands * rows <= max_hashes:
            return bands, rows
    raise ValueError("no banding within max_hashes reaches this recall")


def _signatures(docs: DataFrame, n: int, bands: int, rows: int) -> DataFrame:
    """Per text: an exact 128-bit key of its n-gram set, the set's size and its band hashes."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mix(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            sets = [np.unique(ngrams(words, n)) for words in word_hashes(batch.column(1))]
            sizes = np.array([len(s) for s in sets], np.int64)
            some = np.flatnonzero(sizes)
            found = np.zeros((len(sets), bands), np.uint64)
            keys = np.zeros((2, len(sets)), np.uint64)
            if len(some):
                values = np.concatenate([sets[i] for i in some])
                starts = np.concatenate([[0], np.cumsum(sizes[some])[:-1]])
                keys[0, some] = np.add.reduceat(values, starts)
                keys[1, some] = np.add.reduceat(mix(values), starts)
                for band in range(bands):
                    joint = np.full(len(some), band, np.uint64)
                    for row in range(rows):
                        least = np.minimum.reduceat(values * factors[band * rows + row], starts)
                        joint = mix(joint * np.uint64(31) + least)
                    found[some, band] = joint
            flat = pa.array(found.view(np.int64).ravel())
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands), flat)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(k.view(np.int64)) for k in keys], pa.array(sizes), listed],
                ["id", "key1", "key2", "grams", "bands"],
            )

    return docs.mapInArrow(sign, "id long, key1 long, key2 long, grams long, bands array<long>")


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """The number of n-grams that each two of the sets share."""
    values, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    column = np.full(len(values), -1)
    column[shared] = np.arange(len(shared))
    columns = column[at]
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    rows, columns = rows[columns >= 0], columns[columns >= 0]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, len(shared), _COLUMNS):
        part = slice(*np.searchsorted(columns, [first, first + _COLUMNS]))
        held = np.zeros((len(sets), min(_COLUMNS, len(shared) - first)), np.float32)
        held[rows[part], columns[part] - first] = 1
        total += held @ held.T
    return total


def _compare(n: int, threshold: float):
    """Compares the texts of one bucket, or of two blocks of it."""

    def compare(block: pa.Table) -> pa.Table:
        band = block["band"][0].as_py()
        ids, copies = block["id"].to_numpy(), block["copies"].to_numpy()
        sets = [np.unique(ngrams(words, n)) for words in word_hashes(block["text"].combine_chunks())]
        sizes = np.array([len(s) for s in sets])
        common = _common(sets)
        linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        # Two texts may meet in several buckets: only the first band that they share counts.
        bands = np.stack(block["bands"].to_pylist())
        for earlier in range(band):
            linked &= bands[:, None, earlier] != bands[None, :, earlier]
        if block["one"][0].as_py() != block["other"][0].as_py():
            side = block["block"].to_numpy()
            linked &= side[:, None] != side[None, :]
        links = linked @ copies
        least = ids.copy()
        while True:  # the smallest id that a text is linked to, directly or not
            step = np.minimum(least, np.where(linked, least[None, :], least.max()).min(axis=1))
            if (step == least).all():
                break
            least = step
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some], "least": least[some]})

    return compare


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.999,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Link texts whose sets of ``n``-word runs have a Jaccard similarity of at least ``threshold``.

    Words are separated by white space and compared without regard to case. Returns one row per
    document: the id, ``class_id`` (the smallest id that it is linked to, directly or through
    others; its own if it has no link) and ``links`` (the number of other documents that are
    similar to it, copies included). A pair at the threshold is found with probability
    ``recall``, a closer one with a higher one; a pair found is always right.

    Texts with equal n-gram sets are compared once, as one text with a number of copies. A large
    bucket is split into blocks, and only counts leave a comparison, never pairs. Null and empty
    texts have no links. Ids are whole numbers; rows without one are left out, and a repeated id
    with equal text is one more copy.
    """
    bands, rows = choose_bands(threshold, recall)
    texts = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.lower(text).alias("text"))
    signed = stage(_signatures(texts, n, bands, rows), "signatures")
    key = ["key1", "key2", "grams"]
    sets = stage(
        signed.where("grams > 0").groupBy(*key).agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("bands").alias("bands")),
        "sets",
    )

    met = sets.select("id", "grams", F.posexplode("bands").alias("band", "hash"))
    buckets = met.groupBy("band", "hash").agg(
        F.count("*").alias("texts"), F.sum("grams").alias("size"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("who")
    ).where("texts > 1")
    # Where the same texts meet in several bands, the first is enough.
    first = buckets.groupBy("texts", "size", "who").agg(F.min(F.struct("band", "hash")).alias("bucket"))
    blocks = F.greatest(F.ceil(F.col("size") / BLOCK_NGRAMS), F.ceil(F.col("texts") / BLOCK_TEXTS)).cast("int")
    bucket = first.select("bucket.band", "bucket.hash", blocks.alias("blocks"))
    block = F.pmod(F.xxhash64("id", "hash"), F.col("blocks")).cast("int")
    member = (
        met.join(bucket, ["band", "hash"])
        .select("id", "band", "hash", "blocks", block.alias("block"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
        .select("id", "band", "hash", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
    )
    places = member.groupBy("id").agg(F.collect_list(F.struct("band", "hash", "block", "one", "other")).alias("places"))
    compared = (
        texts.join(places.join(sets.select("id", "copies", "bands"), "id"), "id")
        .dropDuplicates(["id"])
        .select("id", "text", "copies", "bands", F.inline("places"))
        .groupBy("band", "hash", "one", "other")
        .applyInArrow(_compare(n, threshold), "id long, links long, least long")
    )
    found = stage(compared, "found")
    component = connected_components(found.select(F.col("id").alias("a"), F.col("least").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (
        sets.join(links, "id", "left")
        .join(component, "id", "left")
        .select(*key, "copies", F.coalesce("component", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    return signed.select("id", *key).join(classes, key, "left").select(
        F.col("id").alias(doc_id),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).alias("links"),
    )


def link_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar texts and the number of similar texts of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
