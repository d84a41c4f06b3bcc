"""Hand-built verifier cases: each violation kind, the flags, and empty input."""

import pytest

from graphsets.operators import graph as G
from graphsets.operators import verify as V

PATH5 = [(1, 2), (2, 3), (3, 4), (4, 5)]

# name: (edges, states for ids 1, 2, ..., counts (adjacent, self_loop, uncovered, isolated, unlabelled), is_mis)
CASES = {
    "valid": (PATH5, [1, -1, 1, -1, 1], (0, 0, 0, 0, 0), True),
    "maximal_not_maximum": (PATH5, [-1, 1, -1, 1, -1], (0, 0, 0, 0, 0), True),
    "adjacent_members": (PATH5, [1, 1, -1, 1, -1], (1, 0, 0, 0, 0), False),
    "uncovered": (PATH5, [1, -1, -1, -1, 1], (0, 0, 1, 0, 0), False),
    "both_fail": (PATH5, [1, 1, -1, -1, -1], (1, 0, 2, 0, 0), False),
    "isolated_member": (PATH5, [1, -1, 1, -1, 1, 1], (0, 0, 0, 0, 0), True),
    "isolated_non_member": (PATH5, [1, -1, 1, -1, 1, -1], (0, 0, 0, 1, 0), False),
    "no_labels": (PATH5, [], (0, 0, 0, 0, 5), True),
    "odd_state": (PATH5, [1, -1, 7, -1, 1], (0, 0, 0, 0, 1), True),
    "loop_member": ([(1, 1)], [1], (0, 1, 0, 0, 0), False),
    "loop_non_member": ([(1, 1)], [-1], (0, 0, 1, 0, 0), False),
    "repeated_pair": ([(1, 2), (2, 1), (1, 2)], [1, 1], (1, 0, 0, 0, 0), False),
    "empty": ([], [], (0, 0, 0, 0, 0), True),
}


def _inputs(spark, edges, states):
    e = spark.createDataFrame(edges, "src BIGINT, dst BIGINT")
    raw = spark.createDataFrame([(i + 1, s) for i, s in enumerate(states)], "id BIGINT, state INT")
    return e, G.resolve_labels(raw)


@pytest.mark.parametrize("name", list(CASES))
def test_default_verdict(spark, name):
    edges, states, counts, is_mis = CASES[name]
    e, st = _inputs(spark, edges, states)
    row = V.verify_mis(st, e).collect()
    assert len(row) == 1
    r = row[0]
    assert (r["n_adjacent"], r["n_self_loop"], r["n_uncovered"], r["n_isolated"], r["n_unlabelled"]) == counts
    assert r["is_mis"] is is_mis


def test_independence_reported_before_maximality(spark):
    e, st = _inputs(spark, *CASES["both_fail"][:2])
    assert V.verify_mis(st, e).collect()[0]["reason"] == "independence"


def test_require_complete_rejects_unlabelled(spark):
    for name in ("no_labels", "odd_state"):
        e, st = _inputs(spark, *CASES[name][:2])
        r = V.verify_mis(st, e, require_complete=True).collect()[0]
        assert (r["is_mis"], r["reason"]) == (False, "incomplete")


def test_ignore_self_loops(spark):
    e, st = _inputs(spark, *CASES["loop_member"][:2])
    r = V.verify_mis(st, e, ignore_self_loops=True).collect()[0]
    assert (r["is_mis"], r["reason"], r["n_self_loop"]) == (True, "ok", 0)


def test_violation_rows(spark):
    e, st = _inputs(spark, [(1, 2), (2, 1), (3, 3), (4, 5)], [1, 1, 1, -1, -1, -1])
    ind = sorted(tuple(r) for r in V.independence_violations(st, e).collect())
    assert ind == [(1, 2, "adjacent"), (3, 3, "self_loop")]
    mx = sorted(tuple(r) for r in V.maximality_violations(st, e).collect())
    assert mx == [(4, "uncovered"), (5, "uncovered"), (6, "isolated")]


def test_conflicting_labels_count_as_unlabelled(spark):
    e = spark.createDataFrame(PATH5, "src BIGINT, dst BIGINT")
    raw = spark.createDataFrame([(1, 1), (1, 1), (2, -1), (3, 1), (3, -1)], "id BIGINT, state INT")
    r = V.verify_mis(G.resolve_labels(raw), e).collect()[0]
    assert (r["n_conflict"], r["n_unlabelled"]) == (1, 3)


def test_verdict_reads_the_edges_once(spark, tmp_path):
    spark.createDataFrame([(1, 2), (2, 1), (2, 3), (4, 4), (None, 5)], "src BIGINT, dst BIGINT").write.parquet(str(tmp_path / "edges"))
    states = spark.createDataFrame([(1, 1), (2, 1), (3, -1), (4, 1), (5, -1), (6, -1)], "id BIGINT, state INT")
    verdict = V.verify_mis(states, spark.read.parquet(str(tmp_path / "edges")))
    assert not [f for f in verdict.inputFiles() if str(tmp_path) in f]
    # The missing id of the last edge is a vertex without a label.
    assert tuple(verdict.first()) == (False, "independence", 1, 1, 1, 1, 1, 0)


def test_ends_of_members_are_not_gathered(spark):
    # 1 and 4 are members, 6 and 7 have no label, and 5 is on a loop only.
    e, st = _inputs(spark, [(1, 2), (1, 2), (2, 1), (1, 3), (4, 4), (5, 5), (6, 1), (3, 7)], [1, -1, -1, 1, -1])
    verdict = V.verify_mis(st, e)
    assert tuple(verdict.first()) == (False, "independence", 0, 1, 1, 0, 2, 0)
    assert tuple(V.verify_mis(st, e, ignore_self_loops=True).first()) == (False, "maximality", 0, 0, 0, 1, 2, 0)
    plan = verdict._jdf.queryExecution().optimizedPlan().toString()
    assert "NOT member#" in plan[: plan.index("Generate inline")]
