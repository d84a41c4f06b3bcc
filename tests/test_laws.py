"""Queries without a fixed answer, checked by their laws against exact computations."""

from collections import defaultdict

from pyspark.sql import functions as F

from compare import data_dir
from graphsets.operators import graph as G
from graphsets.plans import edge_files, follow_graph, tables


def _adjacency(spark, folder):
    adj = defaultdict(set)
    for r in tables.follow_edges(spark, folder).collect():
        if r["src"] != r["dst"]:
            adj[r["src"]].add(r["dst"])
            adj[r["dst"]].add(r["src"])
        adj.setdefault(r["src"], set())
        adj.setdefault(r["dst"], set())
    return adj


def _check_set_laws(labels, adj):
    assert set(labels) == set(adj)
    for v, (state, rnd) in labels.items():
        assert state in (1, -1) and 1 <= rnd <= 100
        if state == 1:
            assert not any(labels[u][0] == 1 for u in adj[v])
        else:
            assert any(labels[u] == (1, rnd) for u in adj[v])
        if not adj[v]:
            assert (state, rnd) == (1, 1)


def test_seeded_and_fast_sets_keep_their_laws(spark):
    folder = data_dir("sf0.001")
    adj = _adjacency(spark, folder)
    for query in (follow_graph.mis, follow_graph.mis_any_valid):
        rows = query(spark, folder).collect()
        labels = {r["id"]: (r["state"], r["decided_round"]) for r in rows}
        assert len(labels) == len(rows)
        _check_set_laws(labels, adj)


def test_fast_set_is_repeatable(spark):
    folder = data_dir("sf0.001")
    a = sorted(tuple(r) for r in follow_graph.mis_any_valid(spark, folder).collect())
    b = sorted(tuple(r) for r in follow_graph.mis_any_valid(spark, folder).collect())
    assert a == b


def test_trace_and_summary_agree_with_the_labels(spark):
    folder = data_dir("sf0.001")
    labels = follow_graph.mis(spark, folder).collect()
    rounds = max(r["decided_round"] for r in labels)
    trace = follow_graph.mis_trace(spark, folder).orderBy("iteration").collect()
    assert [r["iteration"] for r in trace] == list(range(1, rounds + 2))
    expected = [sum(1 for r in labels if r["decided_round"] > i) for i in range(1, rounds + 1)] + [0]
    assert [r["undecided"] for r in trace] == expected
    assert all(r["elapsed_ms"] >= 0 for r in trace)
    assert all(a > b for a, b in zip(expected, expected[1:-1]))
    s = follow_graph.mis_summary(spark, folder).collect()[0]
    members = sum(1 for r in labels if r["state"] == 1)
    assert (s["total_vertices"], s["mis_vertices"], s["rounds"], s["iterations"]) == (len(labels), members, rounds, rounds + 1)
    assert s["mis_pct"] == float(int(100 * members / len(labels) + 0.5))


def test_estimates_stay_within_their_bounds(spark):
    folder = data_dir("sf0.01")
    edges = tables.follow_edges(spark, folder)
    exact = G.endpoints(edges).count()
    est = follow_graph.approx_distinct_accounts(spark, folder).collect()[0]["accounts"]
    assert abs(est - exact) <= 0.05 * exact

    degrees = sorted(r["degree"] for r in G.degrees(edges).collect())
    n = len(degrees)
    for r in follow_graph.approx_degree_quantiles(spark, folder).collect():
        smaller = sum(1 for d in degrees if d < r["degree"])
        at_most = sum(1 for d in degrees if d <= r["degree"])
        assert r["degree"] in degrees
        assert smaller <= (r["q"] + 0.01) * n and at_most >= (r["q"] - 0.01) * n

    total = edges.count()
    counts = {r["dst"]: r["c"] for r in edges.groupBy("dst").agg(F.count("*").alias("c")).collect()}
    got = {r["id"]: r["est_rows"] for r in follow_graph.approx_top_followed(spark, folder).collect()}
    assert {a for a, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[a] >= 0.005 * total and abs(got[a] - counts[a]) <= 0.001 * total for a in got)


def test_requests_agree_with_the_jobs_they_dispatch(spark):
    folder = data_dir("sf0.01")
    out = {r["request_id"]: r for r in edge_files.run_job_requests(spark, folder).collect()}
    requests = {r["request_id"]: list(r["args"]) for r in tables.job_requests(spark, folder).collect()}
    assert set(out) == set(requests)
    verdicts = {r["request_id"]: r for r in edge_files.verify_job(spark, folder).collect()}
    members = defaultdict(int)
    for r in edge_files.compute_job(spark, folder).collect():
        members[r["path"]] += r["state"] == 1
    for rid, args in requests.items():
        row = out[rid]
        if len(args) != 3 or args[0] not in ("compute", "verify"):
            assert row["outcome"] == "usage"
        elif args[0] == "verify":
            v = verdicts[rid]
            want = {"missing": "missing", "bad_input": "bad_input"}.get(v["status"]) or ("yes" if v["is_mis"] else "no")
            assert row["outcome"] == want
        elif row["outcome"] == "computed":
            assert row["members"] == members[args[1]]
        else:
            assert row["outcome"] in ("missing", "bad_input") and row["members"] is None
