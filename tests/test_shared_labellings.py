"""Many labellings of one graph, verified and repaired together, against one at a time and plain Python."""

import random

import pytest

from brute import is_maximal_independent, md5_priority
from compare import data_dir
from graphsets.operators import graph as G
from graphsets.operators import shared as S
from graphsets.operators import verify as V
from graphsets.plans import labellings

LABELS = "run STRING, id BIGINT, state INT"


def _graph(seed, n=40, edges=60):
    rng = random.Random(seed)
    return [(rng.randrange(n), rng.randrange(n)) for _ in range(edges)] + [(7, 7), (900, 900), (1, 2), (2, 1), (1, 2)]


def _labels(runs, seed=1):
    """Made-up labellings with gaps, odd states, contradictions and ids outside the graph."""
    rng = random.Random(seed)
    rows = [(f"r{run}", i, rng.choice([1, -1, -1, 1, 0, None])) for run in range(runs) for i in (*range(40), 900, 1000 + run) if rng.random() < 0.8]
    return rows + [r for r in rows if r[1] % 9 == 0] + [("r0", 3, 1), ("r0", 3, -1)]


@pytest.mark.parametrize("strict", [False, True])
def test_verdicts_match_those_of_single_labellings(spark, strict):
    edges = spark.createDataFrame(_graph(1), "src BIGINT, dst BIGINT")
    raw = spark.createDataFrame(_labels(70), LABELS)  # more than fit into one pass
    runs = raw.select("run").distinct().unionByName(spark.createDataFrame([("bare",)], "run STRING"))
    options = {"require_complete": strict, "ignore_self_loops": strict}
    got = {r["run"]: tuple(r)[1:] for r in S.verify_labellings(G.resolve_labels(raw, ["run"]), edges, runs, **options).collect()}
    assert len(got) == 71
    copies = spark.createDataFrame([(r["run"], *edge) for r in runs.collect() for edge in _graph(1)], "run STRING, src BIGINT, dst BIGINT")
    single = V.verify_mis(G.resolve_labels(raw, ["run"]), copies, ["run"], subjects=runs, **options)
    assert got == {r["run"]: tuple(r)[1:] for r in single.collect()}


def test_each_graph_has_labellings_of_its_own(spark):
    edges = spark.createDataFrame([("g", 1, 2), ("g", 2, 3), ("h", 1, 2)], "graph STRING, src BIGINT, dst BIGINT")
    rows = [("g", "a", 1, 1), ("g", "a", 2, -1), ("g", "a", 3, 1), ("g", "b", 1, 1), ("g", "b", 2, 1), ("g", "b", 3, -1), ("h", "a", 1, -1), ("h", "a", 2, -1)]
    states = spark.createDataFrame(rows, "graph STRING, run STRING, id BIGINT, state INT")
    got = S.verify_labellings(states, edges, states.select("graph", "run").distinct(), ["graph"]).collect()
    assert {(r["graph"], r["run"]): (r["reason"], r["n_adjacent"], r["n_uncovered"]) for r in got} == {
        ("g", "a"): ("ok", 0, 0), ("g", "b"): ("independence", 1, 0), ("h", "a"): ("maximality", 0, 2)
    }


def test_edges_are_read_once_for_all_labellings(spark):
    """The plan joins the edges to one row per vertex, however many labellings there are."""
    edges = spark.read.parquet(data_dir("sf0.001") + "/follow_edges.parquet").select("src", "dst")
    raw = spark.createDataFrame(_labels(30), LABELS)
    sizes = set()
    for runs in (raw.where("run = 'r1'"), raw):
        verdicts = S.verify_labellings(G.resolve_labels(runs, ["run"]), edges, runs.select("run").distinct())
        sizes.add(verdicts._jdf.queryExecution().optimizedPlan().toString().count("follow_edges"))
        sizes.add(verdicts._jdf.queryExecution().optimizedPlan().toString().count("Join"))
    assert len(sizes) <= 2


def _greedy(edges, labels, run):
    """The repaired states of one labelling, vertex by vertex in the order of the ranking."""
    own = {}
    for r, i, state in labels:
        if r == run:
            own.setdefault(i, set()).add(state)
    ids = {i for edge in edges for i in edge} | set(own)
    near = {i: set() for i in ids}
    for a, b in edges:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    members = set()
    for i in sorted(ids, key=lambda i: (own.get(i) == {1}, md5_priority(42, 1, i), i), reverse=True):
        if not near[i] & members:
            members.add(i)
    return {(run, i, s := 1 if i in members else -1, own.get(i) != {s}) for i in ids}


def test_repair_matches_a_plain_greedy_pass(spark):
    edges, labels = _graph(2), _labels(5)
    table = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    raw = spark.createDataFrame(labels, LABELS)
    runs = raw.select("run").distinct()
    repaired = S.repair_labellings(G.resolve_labels(raw, ["run"]), table, runs).collect()
    want = set().union(*[_greedy(edges, labels, f"r{run}") for run in range(5)])
    assert len(repaired) == len(want)
    assert {tuple(r) for r in repaired} == want
    for run in range(5):
        states = {r["id"]: (r["state"], 0) for r in repaired if r["run"] == f"r{run}"}
        assert is_maximal_independent(edges, states)
    again = spark.createDataFrame([tuple(r)[:3] for r in repaired], LABELS)
    assert S.repair_labellings(again, table, runs).where("changed").isEmpty()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repaired_runs_are_stored_and_valid(spark, scale, tmp_path):
    repaired = labellings.repair_claimed_runs(spark, data_dir(scale), str(tmp_path))
    assert repaired.columns == ["run_id", "id", "state", "changed"]
    edges = spark.read.parquet(data_dir(scale) + "/follow_edges.parquet").select("src", "dst")
    strict = S.verify_labellings(repaired, edges, repaired.select("run_id").distinct(), require_complete=True, ignore_self_loops=True)
    assert {r["reason"] for r in strict.collect()} == {"ok"}
    assert repaired.count() == repaired.select("run_id", "id").distinct().count()
