"""Waves of independent accounts and communities, against their laws and plain Python."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from brute import md5_priority
from compare import data_dir
from graphsets.operators.waves import independent_waves
from graphsets.plans import follow_graph


def _neighbours(edges):
    near = defaultdict(set)
    for a, b in edges:
        near[a], near[b] = near[a] | {b} - {a}, near[b] | {a} - {b}
    return near


def _check_waves(edges, waves):
    near = _neighbours(edges)
    assert set(waves) == set(near)
    for i, wave in waves.items():
        around = {waves[j] for j in near[i]}
        assert wave not in around
        assert set(range(1, wave)) <= around


@pytest.mark.parametrize("seed", [1, 2])
def test_waves_keep_their_laws(spark, seed):
    rng = random.Random(seed)
    clique = [(100 + a, 100 + b) for a in range(7) for b in range(a)]
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(150)] + clique + [(500, 500), (1, 2), (2, 1)]
    table = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    waves = {r["id"]: r["wave"] for r in independent_waves(table).collect()}
    _check_waves(edges, waves)
    assert waves[500] == 1 and max(waves.values()) >= 7
    rng.shuffle(edges)
    again = spark.createDataFrame([(b, a) for a, b in edges], "src BIGINT, dst BIGINT").repartition(5)
    assert {r["id"]: r["wave"] for r in independent_waves(again).collect()} == waves
    assert independent_waves(table.limit(0)).count() == 0


def test_waves_of_several_graphs(spark):
    edges = spark.createDataFrame([("a", 1, 2), ("b", 2, 3), ("b", 1, 3), ("b", 1, 2)], "graph STRING, src BIGINT, dst BIGINT")
    rows = independent_waves(edges, ["graph"]).collect()
    assert Counter((r["graph"], r["wave"]) for r in rows) == {("a", 1): 1, ("a", 2): 1, ("b", 1): 1, ("b", 2): 1, ("b", 3): 1}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_follow_graph_waves_and_communities(spark, scale, tmp_path):
    folder = data_dir(scale)
    edges = [tuple(r) for r in spark.read.parquet(f"{folder}/follow_edges.parquet").select("src", "dst").collect()]
    _check_waves(edges, {r["id"]: r["wave"] for r in follow_graph.conflict_free_waves(spark, folder).collect()})

    near = _neighbours(edges)
    order = {i: (len(near[i]), md5_priority(42, 1, i), i) for i in near}
    centres = set()
    for i in sorted(near, key=order.get, reverse=True):
        if not near[i] & centres:
            centres.add(i)
    own = {i: i if i in centres else max(near[i] & centres, key=order.get) for i in near}
    want = Counter(tuple(sorted((own[a], own[b]))) for a, b in edges)
    got = follow_graph.community_graph(spark, folder, str(tmp_path)).collect()
    assert {(r["src"], r["dst"]): r["rows"] for r in got} == want
    stored = spark.read.parquet(str(tmp_path / "communities"))
    assert {r["id"]: r["centre"] for r in stored.collect()} == own
    assert stored.where(F.col("centre").isNull()).isEmpty()
