"""Hub-safe endpoint joins: the split plan returns the same rows as a plain join."""

import random

from brute import seeded_rounds
from pyspark.sql import functions as F

from graphsets.operators import graph as G
from graphsets.operators import mis as M
from graphsets.operators.skew import endpoint_join, hot_threshold, hot_vertices


def _hub_graph(spark):
    rng = random.Random(5)
    rows = [(0, i) for i in range(1, 400)] + [(rng.randint(1, 400), rng.randint(1, 400)) for _ in range(400)]
    return spark.createDataFrame(rows, "src BIGINT, dst BIGINT")


def test_no_hot_set_when_no_vertex_can_reach_the_threshold(spark):
    assert hot_vertices(_hub_graph(spark)) is None


def test_threshold_bounds_the_hot_set():
    assert hot_threshold(10**12, max_hot=100_000) == 20_000_000
    assert hot_threshold(10, max_hot=100_000, min_degree=1) == 1


def test_split_join_equals_plain_join(spark):
    edges = _hub_graph(spark)
    hot = hot_vertices(edges, min_degree=50)
    assert [r["id"] for r in hot.collect()] == [0]
    vertices = spark.createDataFrame([(i, i % 3) for i in range(0, 401)], "id BIGINT, state INT")
    for how in ("inner", "left", "left_semi", "left_anti"):
        plain = sorted(tuple(r) for r in endpoint_join(edges, "src", vertices, how).collect())
        split = sorted(tuple(r) for r in endpoint_join(edges, "src", vertices, how, hot).collect())
        assert plain == split, how


def test_mis_with_hot_vertices_matches(spark):
    star = [(0, i) for i in range(1, 10_101)] + [(i, i + 1) for i in range(1, 200)]
    edges = spark.createDataFrame(star, "src BIGINT, dst BIGINT")
    assert [r["id"] for r in hot_vertices(edges).collect()] == [0]
    labels = M.maximal_independent_set(edges).labels.collect()
    assert {r["id"]: (r["state"], r["decided_round"]) for r in labels} == seeded_rounds(star)


def test_plans_have_no_python_udf_or_cartesian_product(spark, capsys):
    edges = _hub_graph(spark)
    pairs = edges.where("src < dst")
    plan = M.exclude_neighbors(pairs, M.local_maxima(pairs, edges.selectExpr("src AS id").distinct()))
    plan.explain()
    text = capsys.readouterr().out
    assert "md5" in text
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_joins_in_a_row_read_the_edges_once(spark, tmp_path):
    _hub_graph(spark).write.parquet(str(tmp_path / "edges"))
    edges = spark.read.parquet(str(tmp_path / "edges"))
    hot = hot_vertices(edges, min_degree=50)
    vertices = spark.createDataFrame([(i,) for i in range(401)], "id BIGINT")
    joined = endpoint_join(endpoint_join(edges, "src", vertices, "left_semi", hot), "dst", vertices, "left_semi", hot)
    plan = joined._jdf.queryExecution().optimizedPlan().collectLeaves().toString()
    assert plan.count("[src#") == 1
    assert joined.count() == edges.count()


def test_neighbour_messages_read_the_edges_once(spark, tmp_path):
    _hub_graph(spark).write.parquet(str(tmp_path / "edges"))
    edges = spark.read.parquet(str(tmp_path / "edges"))
    vertices = spark.createDataFrame([(i, i % 2) for i in range(401)], "id BIGINT, state INT")
    told = G.aggregate_neighbors(G.Graph(vertices, edges), F.sum("nbr_state").alias("odd"), F.count("*").alias("n"))
    plan = told._jdf.queryExecution().optimizedPlan().collectLeaves().toString()
    assert plan.count("[src#") == 1
    pairs = [(r["src"], r["dst"]) for r in edges.collect() if r["src"] != r["dst"]]
    want = {}
    for a, b in pairs + [(b, a) for a, b in pairs]:
        odd, n = want.get(a, (0, 0))
        want[a] = (odd + b % 2, n + 1)
    assert {r["id"]: (r["odd"], r["n"]) for r in told.collect()} == want


def test_first_round_takes_degrees_from_its_vertices(spark, monkeypatch):
    def read_again(*args):
        raise AssertionError("the edges were read again for their degrees")

    monkeypatch.setattr(M, "hot_vertices", read_again)
    star = [(0, i) for i in range(1, 10_101)] + [(7, 7), (-1, -1)]
    labels = M.maximal_independent_set(spark.createDataFrame(star, "src BIGINT, dst BIGINT")).labels.collect()
    assert {r["id"]: (r["state"], r["decided_round"]) for r in labels} == seeded_rounds(star)
