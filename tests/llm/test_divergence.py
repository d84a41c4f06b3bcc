"""Source divergence against brute force, over made-up texts and odd rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from compare import data_dir
from graphsets.llm import divergence
from graphsets.llm.divergence import source_divergence
from graphsets.llm.term_index import TermIndex

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def _brute(rows, min_docs, top):
    rows = [tuple(x or "" for x in row) for row in rows]
    texts = [(lang, source, re.findall(r"[^\x00-\x60\x7b-\x7f]+", text.translate(UPPER))) for lang, source, text in rows]
    out = set()
    for lang in {r[0] for r in texts}:
        docs = Counter(t for x, _, found in texts if x == lang for t in set(found))
        kept = [t for t, n in docs.items() if n >= min_docs]

        def shares(own):
            n = Counter(t for x, source, found in texts if x == lang and own in (None, source) for t in found)
            total = sum(n[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (n[t] + 5) // total for t in kept}, n

        usual, _ = shares(None)
        sources = {s: shares(s) for x, s, _ in texts if x == lang}
        for source, (p, n) in sources.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other) for other, (q, _) in sources.items() if other != source]
            telling = [(usual[t] - p[t], t) for t in kept if n[t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(telling)[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def _rows():
    rng = random.Random(8)
    words = ["The", "the", "État", "中文", "x", "don't", "a1b", "\U0001f600", *(f"w{c}" for c in "abcdefghijkl")]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "s3", None]), " ".join(rng.choices(words, k=rng.randrange(12)))) for _ in range(300)]
    return [*rows, ("en", "bare", None), ("fr", "only", "seldom"), ("fr", "other", ""), ("en", "s1", "the " * 20_000)]


@pytest.mark.parametrize(("per_pass", "cells"), [(2_000_000, 2_000_000), (10, 20)])
def test_divergence_matches_brute_force(spark, monkeypatch, per_pass, cells):
    monkeypatch.setattr(divergence, "CELLS", cells)
    rows = _rows()
    docs = spark.createDataFrame([(*r, 1, 1) for r in rows], "lang string, source string, text string, term int, number int")
    got = source_divergence(docs, min_docs=5, top_terms=4, terms_per_pass=per_pass).collect()
    assert len({tuple(r) for r in got}) == len(got)
    assert {tuple(r) for r in got} == _brute(rows, 5, 4)
    assert source_divergence(docs.limit(0)).count() == 0


def test_divergence_of_real_texts(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("lang", "source", "text")
    assert {tuple(r) for r in source_divergence(docs).collect()} == _brute([tuple(r) for r in docs.collect()], 30, 50)


def test_index_finds_members_only():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    index = TermIndex(keys[:3000])
    assert len(np.unique(index.keys, axis=0)) == 3000
    slots = index.find(np.concatenate([keys, keys[:10]]))
    assert np.array_equal(np.sort(slots), np.sort(np.concatenate([np.arange(3000), index.find(keys[:10])])))
    assert len(TermIndex(keys[:0]).find(keys)) == 0
