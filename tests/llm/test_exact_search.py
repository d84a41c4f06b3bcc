"""Exact search by inner product against brute force, ties and odd vectors."""

import math
import random

import pytest
from pyspark.sql import functions as F

from graphsets.llm.exact_search import largest_products

SCHEMA = "vec_id long, embedding array<double>, rank int, block int, shard string"


def _brute(rows, is_query, k, scale=256):
    whole = {i: [math.floor(scale * x) for x in v] for i, v in rows}
    out = {}
    for q in filter(is_query, whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


def _found(spark, rows, is_query, **how):
    df = spark.createDataFrame([(i, v, 0, 0, "") for i, v in rows], SCHEMA)
    got = largest_products(df, is_query, **how).collect()
    result = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in got}
    assert len(result) == len(got)
    return result


@pytest.mark.parametrize("spread", [0.02, 1.0, 1e5])
def test_search_is_exact(spark, spread):
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(8)]
    rows = [(i, [c + spread * rng.gauss(0, 1) for c in rng.choice(centres)]) for i in range(3000 if spread < 2 else 300)]
    want = _brute(rows, lambda i: i % 50 == 0, 5)
    assert _found(spark, rows, F.col("vec_id") % 50 == 0, shard_rows=1000, block_queries=25) == want


def test_ties_go_to_the_smaller_id(spark):
    rng = random.Random(6)
    rows = [(i, [rng.choice([-1.0, 0.0, 1.0]) for _ in range(3)]) for i in range(400)]
    assert _found(spark, rows, F.col("vec_id") < 40, shard_rows=100) == _brute(rows, lambda i: i < 40, 5)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(1, [1.0, 2.0]), (2, [0.0, 0.0]), (3, [1.0, 2.0]), (4, [5.0]), (5, [])]
    odd = [(6, None), (7, [None, 1.0]), (8, [nan, 1.0]), (9, [inf, 1.0]), (None, [1.0, 1.0])]
    found = _found(spark, good + odd, F.lit(True))
    assert found == _brute(good, lambda i: True, 5)
    assert found[1, 1] == (3, 5 * 256**2) and found[2, 1] == (1, 0)
    assert _found(spark, [], F.lit(True)) == {}
    # A repeated row is a candidate of its own, and is asked once.
    assert _found(spark, [(1, [1.0]), (1, [1.0]), (2, [2.0]), (2, [2.0])], F.col("vec_id") == 1) == {
        (1, 1): (2, 2 * 256**2), (1, 2): (2, 2 * 256**2)
    }
