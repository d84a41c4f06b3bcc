"""Telling poor documents from good ones without hand-made labels.

Heuristic labellers vote on every document, or abstain. Expectation-maximisation estimates from
the votes alone how reliable each labeller is, and so how likely each document is to be poor. A
linear scorer over hashed byte 4-grams learns those likelihoods and then judges all documents,
also those on which the labellers had little to say.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphsets.llm.common import read_table
from graphsets.llm.shingles import word_hashes

GOOD, POOR, ABSTAIN = 0, 1, 2
LABELLERS = ("symbols", "capitals", "mark_runs", "repeats", "sentence_ends", "function_words")
#: How often a labeller is right at least. Without it, "all is good and every objection wrong" fits too.
WORST = 0.8
FEATURES = 4096
#: Texts with fewer words say too little for any labeller.
FEWEST_WORDS = 12
#: Bytes that a text needs for half the weight of its shares.
SHORT = 64
#: Frequent short words of English, French, German and Spanish prose.
FUNCTION_WORDS = (
    "a and as by for in is it of on the to was with de des en et la le les que un une"
    " das den der die ein ist und von zu con del el las los por se y"
)
_CHUNK = 256
_SPACE, _CAPITAL, _END, _MARK, _SYMBOL = 1, 2, 3, 4, 5
_KINDS = np.zeros(256, np.uint8)
for _kind, _bytes in {_CAPITAL: string.ascii_uppercase, _SYMBOL: string.punctuation, _MARK: ",;:'\"()-", _END: ".!?", _SPACE: string.whitespace}.items():
    _KINDS[list(_bytes.encode())] = _kind


def votes(texts: pa.Array) -> np.ndarray:
    """A row per text with each labeller's vote: ``GOOD``, ``POOR`` or ``ABSTAIN``.

    Five look for a defect and abstain where they find none: odd symbols, words in capitals, runs
    of marks, words repeated at once, and sentences that never end or always do. The last one also
    knows good prose, by its function words.
    """
    known = np.concatenate(list(word_hashes(pa.array([FUNCTION_WORDS]))))
    cast = np.full((len(texts), len(LABELLERS)), ABSTAIN, np.int8)
    for row, text, words in zip(cast, texts, word_hashes(texts)):
        n = len(words)
        if n < FEWEST_WORDS:
            continue
        kinds = _KINDS[np.frombuffer(text.as_py().encode(), np.uint8)]
        before, after = kinds[:-1], kinds[1:]
        again = np.append(False, words[1:] == words[:-1])
        function = np.isin(words[~again], known).sum() / n
        ends = ((before == _END) & (after == _SPACE)).sum() / n
        defects = (
            (kinds == _SYMBOL).mean() > 0.02,
            ((before == _CAPITAL) & (after == _CAPITAL)).sum() / n > 0.5,
            ((before >= _END) & (after >= _END)).sum() / n > 0.15,
            again.sum() / n > 0.15,
            ends < 0.005 or ends > 0.5,
        )
        row[:5] = np.where(defects, POOR, ABSTAIN)
        row[5] = GOOD if function > 0.1 else POOR if function < 0.03 else ABSTAIN
    return cast


def poor_likelihood(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """How likely a document with each pattern of votes is poor.

    ``patterns`` has a row per distinct pattern and a column per labeller, ``counts`` the number
    of documents. Starts from the majority of the votes, then estimates in turn how often each
    labeller is right (``WORST`` at least: all were made to be), and the likelihoods that follow. Abstentions say nothing, so a document
    without votes is as likely poor as any.
    """
    against, given = patterns == POOR, patterns != ABSTAIN
    poor = (against.sum(1) + 0.1) / (given.sum(1) + 1)
    for _ in range(rounds):
        right = np.where(against, poor[:, None], 1 - poor[:, None]) * given
        accuracy = np.clip((counts @ right + 8) / (counts @ given + 10), WORST, 0.999)
        share = (counts @ poor + 1) / (counts.sum() + 10)
        says = np.where(against, 1.0, -1.0) * given
        poor = 1 / (1 + np.exp(-(says @ np.log(accuracy / (1 - accuracy)) + np.log(share / (1 - share)))))
    return poor


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """For some hundred texts at a time, a row each: shares of hashed byte 4-grams, and last the
    share of words that repeat the one before.

    Shares of short texts are drawn to zero: they say little.
    """
    for first in range(0, len(texts), _CHUNK):
        part = texts[first : first + _CHUNK]
        rows = np.zeros((len(part), FEATURES + 1), np.float32)
        for row, text, words in zip(rows, part, word_hashes(part)):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8).astype(np.uint32)
            if len(data) > 3:
                grams = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
                times = np.bincount((grams * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=FEATURES)
                row[:FEATURES] = times / (len(grams) + SHORT)
                row[FEATURES] = (words[1:] == words[:-1]).sum() / (len(words) + SHORT / 8)
        yield rows


def train(rows: np.ndarray, poor: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights per feature, and last a constant, of a logistic model of ``poor``."""
    scale = 1 / (rows.std(axis=0) + 0.01)
    scale[-1] *= 10  # else thousands of 4-grams together outweigh the share of repeated words
    rows = np.column_stack([rows * scale, np.ones(len(rows), np.float32)])
    weights, mean, square = np.zeros((3, rows.shape[1]), np.float32)
    for step in range(1, steps + 1):  # gradient descent in Adam's steps, with a slight pull to zero
        error = 1 / (1 + np.exp(-np.clip(rows @ weights, -50, 50))) - poor
        slope = rows.T @ error / len(poor) + 0.01 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weights -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return weights * np.append(scale, 1)


def training_bound(rows: int, wanted: int) -> int:
    """Rows whose 64-bit hash is at most this number are about ``wanted`` of ``rows``, however many there are."""
    return min(2**63 - 1, -(2**63) + wanted * 2**64 // max(rows, 1))


def fit_scorer(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", train_rows: int = 5_000):
    """Learn to score texts; returns a function from a text column to its likelihood of being poor.

    The votes of all documents count in the estimate of the labellers. The scorer is trained on
    about ``train_rows`` of them, picked by a hash of the id; only their votes and features are
    gathered on the driver, which have the same size for any text.
    """

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in votes(batch.column(0)).T], list(LABELLERS))

    found = docs.select(text).mapInArrow(cast, ", ".join(f"{name} byte" for name in LABELLERS))
    patterns = found.groupBy(*LABELLERS).count().toPandas()  # at most 2^5 * 3 rows
    counts = patterns.pop("count").to_numpy(float)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start = batch.column(0), 0
            for rows in features(texts):
                cast_here = votes(texts[start : start + len(rows)])
                start += len(rows)
                # Shares have few distinct values, so they shrink to a fraction on their way to the driver.
                columns = [pa.array([row.tobytes() for row in cast_here], pa.binary()), pa.array([zlib.compress(row, 1) for row in rows], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["votes", "features"])

    bound = training_bound(int(counts.sum()), train_rows)
    picked = docs.where(F.xxhash64(F.col(doc_id), F.lit("train")) <= F.lit(bound))
    sample = picked.select(text).mapInArrow(describe, "votes binary, features binary").toArrow()
    likely = dict(zip(map(bytes, patterns.to_numpy(np.int8)), poor_likelihood(patterns.to_numpy(), counts)))
    poor = np.array([likely[row] for row in sample["votes"].to_pylist()], np.float32)
    if not len(poor):
        weights = np.zeros(FEATURES + 2)
        weights[-1] = -1.0
    else:
        rows = np.empty((len(poor), FEATURES + 1), np.float32)
        for row, packed in zip(rows, sample["features"]):
            row[:] = np.frombuffer(zlib.decompress(packed.as_py()), np.float32)
        weights = train(rows, poor)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        sums = [np.empty(0), *[rows @ weights[:-1] + weights[-1] for rows in features(texts)]]
        return pa.array(1 / (1 + np.exp(-np.clip(np.concatenate(sums), -50, 50))))

    return score


def score_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", train_rows: int = 5_000) -> DataFrame:
    """Add ``poor`` (the likelihood that a document is poor) and ``kept`` (whether it is under 0.5).

    Columns of those names are replaced. Null and empty texts hold nothing poor: they get 0 and are kept, as
    are all documents where the labellers agree on everything. Every row is judged by itself, so
    repeated rows get equal results.
    """
    score = fit_scorer(docs, doc_id, text, train_rows)
    poor = F.when(F.char_length(text) > 0, score(F.col(text))).otherwise(F.lit(0.0))
    return docs.withColumn("poor", poor).withColumn("kept", F.col("poor") < 0.5)


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each document is good enough to train on, with its likelihood of being poor."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(docs).select("doc_id", "poor", "kept")
