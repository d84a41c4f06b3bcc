"""How far the sources of each language differ in the terms they use."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphsets.llm.common import Scratch, read_table, stage
from graphsets.llm.spelling import lower_ascii
from graphsets.llm.term_index import TermIndex

#: Shares are in parts of a thousand million; so much is added to each count, so that none is zero.
UNITS, ADDED = 1_000_000_000, 5
#: A task hands over its counts once they fill so many slots.
TASK_SLOTS = 4_000_000
#: Sources are compared over so many shares at a time.
CELLS = 2_000_000


def terms(text: Column) -> Column:
    """The runs of letters and non-ASCII characters of a text, with A to Z in lower case."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(r"[^\x00-\x60\x7B-\x7F]+"), F.lit(0))


def _keys(rows: pa.Table) -> np.ndarray:
    """The two halves of the terms' 128-bit keys side by side."""
    return np.stack([rows[half].to_numpy() for half in "ab"], axis=1).view(np.uint64)


def _counter(shared: Broadcast):
    """Counts the indexed terms of each language and source in dense slots."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dense: dict[tuple[str, str], np.ndarray] = {}

        def handed_over() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in dense.items():
                used = np.flatnonzero(counts)
                keys = shared.value[lang].keys[used].view(np.int64)
                names = {"lang": pa.repeat(lang, len(used)), "source": pa.repeat(source, len(used))}
                yield pa.RecordBatch.from_pydict(names | {"a": keys[:, 0].copy(), "b": keys[:, 1].copy(), "n": counts[used]})
            dense.clear()

        for batch in batches:
            rows = pa.table(batch).sort_by([("lang", "ascending"), ("source", "ascending")])
            start = 0
            for group, members in groupby(zip(rows["lang"].to_pylist(), rows["source"].to_pylist())):
                some = rows.slice(start, sum(1 for _ in members)).select(["a", "b"])
                start += len(some)
                if group[0] in shared.value:
                    index = shared.value[group[0]]
                    slots = index.find(_keys(pa.table({half: some[half].combine_chunks().flatten() for half in "ab"})))
                    np.add.at(dense.setdefault(group, np.zeros(len(index.keys), np.int64)), slots, 1)
            if sum(map(len, dense.values())) > TASK_SLOTS:
                yield from handed_over()
        yield from handed_over()

    return count


def _recount(docs: DataFrame, kept: DataFrame, terms_per_pass: int, scratch: Scratch) -> DataFrame:
    """The occurrences of each kept term in each language and source: ``lang, source, a, b, n``.

    Each pass over the texts broadcasts the perfect hashes of at most about ``terms_per_pass`` terms.
    """
    spark = docs.sparkSession
    passes = 1 + kept.count() // terms_per_pass
    hashed = docs.select("lang", "source", terms(F.col("text")).alias("terms")).select(
        "lang",
        "source",
        F.transform("terms", lambda t: F.xxhash64(t)).alias("a"),
        F.transform("terms", lambda t: F.xxhash64(F.lit(1), t)).alias("b"),
    )
    counted = None
    for number in range(passes):
        shard = kept.where(F.pmod("a", F.lit(passes)) == number).select("lang", "a", "b").toArrow().sort_by("lang")
        indexes, start = {}, 0
        for lang, members in groupby(shard["lang"].to_pylist()):
            some = shard.slice(start, sum(1 for _ in members))
            start += len(some)
            indexes[lang] = TermIndex(_keys(some))
        shared = spark.sparkContext.broadcast(indexes)
        part = scratch.stage(
            hashed.mapInArrow(_counter(shared), "lang string, source string, a long, b long, n long")
            .groupBy("lang", "source", "a", "b")
            .agg(F.sum("n").alias("n"))
        )
        shared.destroy()
        counted = part if counted is None else counted.unionByName(part)
    return counted


def _share(n: str, total: str, size: str) -> Column:
    """Part of a total in ``UNITS``, rounded down, and 1; decimals keep the products exact."""
    return F.expr(
        f"1 + (cast({UNITS} AS decimal(10)) * cast({n} + {ADDED} AS decimal(20))) div cast({total} + {ADDED} * {size} AS decimal(20))"
    )


def _differences(found: pa.Table) -> pa.Table:
    """The summed differences between all sources of a language over one part of its terms.

    Rows without a key hold the share of a term that the source lacks.
    """
    lacks = found.filter(found["a"].is_null()).sort_by("source")
    has = found.filter(found["a"].is_valid())
    names = lacks["source"].to_pylist()
    at = {name: i for i, name in enumerate(names)}
    keys, term = np.unique(_keys(has), axis=0, return_inverse=True)
    shares = np.repeat(lacks["share"].to_numpy()[:, None], len(keys), axis=1)
    shares[[at[name] for name in has["source"].to_pylist()], term.ravel()] = has["share"].to_numpy()
    sums = np.array([np.abs(shares - own).sum(axis=1) for own in shares]).ravel()
    first = np.repeat(np.arange(len(names)), len(names))
    second = np.tile(np.arange(len(names)), len(names))
    other = first != second
    source = pa.array(names, pa.string())
    return pa.table(
        {
            "lang": pa.repeat(found["lang"][0], int(other.sum())),
            "source": source.take(pa.array(first[other])),
            "item": source.take(pa.array(second[other])),
            "value": sums[other],
        }
    )


def source_divergence(
    docs: DataFrame,
    min_docs: int = 30,
    top_terms: int = 50,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
    terms_per_pass: int = 2_000_000,
) -> DataFrame:
    """Compare the sources of each language by the terms that ``min_docs`` of its documents or more hold.

    A first pass counts the documents of every term exactly. The kept terms' keys go into minimal
    perfect hashes, which are broadcast a shard at a time, and a second pass counts each source's
    occurrences in dense slots. A term's share is ``1 + floor(10**9 * (count + 5) / (N + 5 * V))``,
    with ``N`` the occurrences of all ``V`` kept terms of the language in that source.

    Returns ``lang, source, part, item, value, rank``. With part ``pair``, ``item`` is each other
    source of the language, and ``value`` the difference between their shares, summed over all kept
    terms. With part ``term``, ``item`` is one of the ``top_terms`` terms whose share in the source
    exceeds that in the whole language the most, and ``value`` says by how much. Ranks start at 1,
    with the largest value, ties to the smaller item. Null values count as empty strings; sources
    without terms are compared too.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    with Scratch(docs.sparkSession, "divergence") as scratch:
        groups = scratch.stage(docs.select("lang", "source").distinct())
        held = docs.select("lang", F.explode(F.array_distinct(terms(F.col("text")))).alias("term"))
        kept = scratch.stage(
            held.groupBy("lang", "term").count().where(F.col("count") >= min_docs).select(
                "lang", "term", F.xxhash64("term").alias("a"), F.xxhash64(F.lit(1), "term").alias("b")
            )
        )
        counts = _recount(docs, kept, terms_per_pass, scratch)
        # One row per source, with its occurrences and, for its language, the kept terms and the sources.
        sizes = groups.groupBy("lang").agg(F.count("*").alias("sources")).join(
            kept.groupBy("lang").agg(F.count("*").alias("size")), "lang", "left"
        )
        totals = scratch.stage(
            groups.join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
            .join(sizes, "lang")
            .fillna(0, ["total", "size"])
        )
        parts = (1 + F.floor(F.col("sources") * F.col("size") / CELLS)).cast("long")
        shares = scratch.stage(
            counts.join(totals, ["lang", "source"]).select(
                "lang", "source", "a", "b", "n", _share("n", "total", "size").alias("share"), F.pmod("a", parts).alias("number")
            )
        )
        none = F.lit(None).cast("long")
        lacking = totals.select(
            "lang", "source", none.alias("a"), none.alias("b"),
            F.when(F.col("size") > 0, _share("0", "total", "greatest(size, 1)")).otherwise(0).alias("share"),
            F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("number"),
        )
        pairs = (
            shares.drop("n")
            .unionByName(lacking)
            .groupBy("lang", "number")
            .applyInArrow(_differences, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item")
            .agg(F.sum("value").alias("value"))
        )
        whole = shares.groupBy("lang", "a", "b").agg(F.sum("n").alias("n")).join(
            totals.groupBy("lang").agg(F.sum("total").alias("total"), F.max("size").alias("size")), "lang"
        )
        whole = whole.select("lang", "a", "b", _share("n", "total", "size").alias("usual")).join(kept, ["lang", "a", "b"])
        above = shares.join(whole, ["lang", "a", "b"]).where(F.col("share") > F.col("usual"))
        telling = above.select("lang", "source", F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
        ranked = []
        for part, rows in (("pair", pairs), ("term", telling)):
            rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
            ranked.append(rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank")))
        return stage(ranked[0].unionByName(ranked[1].where(F.col("rank") <= top_terms)), "divergence")


def audit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of all documents differ within each language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
