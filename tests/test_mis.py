"""The seeded set: hand cases, a brute-force check on random graphs, laws and restarts."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from brute import is_maximal_independent, seeded_rounds
from graphsets.operators import graph as G
from graphsets.operators import mis as M
from graphsets.operators import verify as V
from graphsets.sources.workspace import work_dir


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src BIGINT, dst BIGINT")


def _labels(result, key=None):
    rows = result.labels.collect()
    if key is None:
        return {r["id"]: (r["state"], r["decided_round"]) for r in rows}
    out = {}
    for r in rows:
        out.setdefault(r[key], {})[r["id"]] = (r["state"], r["decided_round"])
    return out


def _members(labels):
    return sorted(v for v, (s, _) in labels.items() if s == 1)


def test_priority_matches_hashlib(spark):
    row = spark.range(1).select(M.priority(F.lit(7), 42, 1).alias("p")).collect()[0]
    assert row["p"] == "969b69ed2747d5ee8482304d357990af"


def test_hand_cases(spark):
    cases = {
        "path5": ([(i, i + 1) for i in range(1, 5)], [1, 4], 1),
        "triangle": ([(1, 2), (2, 3), (3, 1)], [3], 1),
        "star": ([(0, i) for i in range(1, 6)], [1, 2, 3, 4, 5], 2),
        "multi": ([(1, 2), (2, 1), (1, 2)], [1], 1),
        "loop": ([(1, 1)], [1], 1),
        "wide_ids": ([(-(2**63), 0), (0, 2**63 - 1)], [-(2**63), 2**63 - 1], 2),
    }
    for name, (pairs, members, rounds) in cases.items():
        result = M.maximal_independent_set(_edges(spark, pairs))
        labels = _labels(result)
        assert _members(labels) == members, name
        assert result.rounds == rounds, name
        assert labels == seeded_rounds(pairs), name


def test_line100(spark):
    pairs = [(i, i + 1) for i in range(1, 100)]
    labels = _labels(M.maximal_independent_set(_edges(spark, pairs)))
    members = _members(labels)
    assert (len(members), sum(members)) == (44, 2273)


def test_empty_graph(spark):
    result = M.maximal_independent_set(_edges(spark, []))
    assert result.labels.count() == 0
    assert [tuple(r)[:2] for r in result.trace().collect()] == [(1, 0)]
    s = result.summary().collect()[0]
    assert (s["total_vertices"], s["mis_vertices"], s["mis_pct"], s["rounds"], s["iterations"]) == (0, 0, 0.0, 0, 1)


def test_input_states_are_ignored_and_isolated_vertices_join(spark):
    e = _edges(spark, [(i, i + 1) for i in range(1, 5)])
    extra = spark.createDataFrame([(6,)], "id BIGINT")
    labels = _labels(M.maximal_independent_set(e, extra))
    assert _members(labels) == [1, 4, 6]
    assert labels[6] == (1, 1)


def _random_graph(rng):
    n = rng.randint(1, 12)
    ids = rng.sample(range(-20, 40), n)
    return [(rng.choice(ids), rng.choice(ids)) for _ in range(rng.randint(1, 25))]


@settings(max_examples=3, deadline=None)
@given(st.integers(min_value=0, max_value=10**6))
def test_random_graphs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    graphs = {f"g{i}": _random_graph(rng) for i in range(25)}
    rows = [(k, a, b) for k, pairs in graphs.items() for a, b in pairs]
    edges = spark.createDataFrame(rows, "g STRING, src BIGINT, dst BIGINT")
    got = _labels(M.maximal_independent_set(edges, keys=["g"]), key="g")
    for k, pairs in graphs.items():
        want = seeded_rounds(pairs)
        assert got[k] == want, k
        assert is_maximal_independent(pairs, got[k]), k


def test_order_duplication_and_partitioning_do_not_matter(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(0, 60), rng.randint(0, 60)) for _ in range(150)]
    base = _labels(M.maximal_independent_set(_edges(spark, pairs)))
    noisy = pairs + [(b, a) for a, b in pairs[:40]] + pairs[:30]
    rng.shuffle(noisy)
    again = _labels(M.maximal_independent_set(_edges(spark, noisy).repartition(7)))
    assert base == again


def test_fast_hasher_gives_a_valid_repeatable_set(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(0, 80), rng.randint(0, 80)) for _ in range(200)]
    first = _labels(M.maximal_independent_set(_edges(spark, pairs), hasher="xxhash64"))
    second = _labels(M.maximal_independent_set(_edges(spark, list(reversed(pairs))).repartition(5), hasher="xxhash64"))
    assert first == second
    assert is_maximal_independent(pairs, first)
    assert all(s in (1, -1) and 1 <= r <= 100 for s, r in first.values())


def test_mutations_are_caught(spark):
    pairs = [(i, i + 1) for i in range(1, 30)] + [(1, 10), (5, 20)]
    e = _edges(spark, pairs)
    labels = _labels(M.maximal_independent_set(e))
    flip_in = next(v for v, (s, _) in labels.items() if s == -1)
    flip_out = next(v for v, (s, _) in labels.items() if s == 1)
    for victim, new, reason in ((flip_in, 1, "independence"), (flip_out, -1, "maximality")):
        rows = [(v, new if v == victim else s) for v, (s, _) in labels.items()]
        states = G.resolve_labels(spark.createDataFrame(rows, "id BIGINT, state INT"))
        assert V.verify_mis(states, e).collect()[0]["reason"] == reason


def test_trace_and_summary(spark):
    pairs = [(i, i + 1) for i in range(1, 100)]
    result = M.maximal_independent_set(_edges(spark, pairs))
    trace = [tuple(r)[:2] for r in result.trace().orderBy("iteration").collect()]
    want = seeded_rounds(pairs)
    rounds = max(r for _, r in want.values())
    expected = [(i, sum(1 for _, r in want.values() if r > i)) for i in range(1, rounds + 1)] + [(rounds + 1, 0)]
    assert trace == expected
    s = result.summary().collect()[0]
    assert (s["total_vertices"], s["mis_vertices"], s["mis_pct"], s["rounds"], s["iterations"]) == (100, 44, 44.0, rounds, rounds + 1)


def test_round_limit_raises(spark):
    with pytest.raises(M.RoundLimitExceeded):
        M.maximal_independent_set(_edges(spark, [(i, i + 1) for i in range(1, 100)]), max_rounds=1)


def _tangle(seed, nodes=300, rows=900):
    rng = random.Random(seed)
    return [(rng.randint(0, nodes), rng.randint(0, nodes)) for _ in range(rows)]


def test_resume_after_stop_equals_uninterrupted(spark, tmp_path):
    pairs = _tangle(11)
    e = _edges(spark, pairs)
    state = str(tmp_path / "state")
    partial = M.maximal_independent_set(e, state_dir=state, stop_after=1)
    assert partial.rounds == 1
    resumed = M.maximal_independent_set(e, state_dir=state)
    assert resumed.state_dir == partial.state_dir
    want = seeded_rounds(pairs)
    assert _labels(resumed) == want
    left = [r["undecided"] for r in resumed.trace().orderBy("iteration").collect()]
    rounds = max(r for _, r in want.values())
    assert left == [sum(1 for _, r in want.values() if r > i) for i in range(1, rounds + 1)] + [0]


def test_restart_on_a_grown_input_starts_afresh(spark, tmp_path):
    pairs = _tangle(12)
    state = str(tmp_path / "state")
    M.maximal_independent_set(_edges(spark, pairs), state_dir=state, stop_after=1)
    pairs.append((5_000, 5_001))
    assert _labels(M.maximal_independent_set(_edges(spark, pairs), state_dir=state)) == seeded_rounds(pairs)


def test_stop_before_the_labels_are_stored_keeps_all_rounds(spark, tmp_path):
    e = _edges(spark, _tangle(13))
    state = str(tmp_path / "state")
    first = M.maximal_independent_set(e, state_dir=state)
    again = M.maximal_independent_set(e, state_dir=state)
    assert again.state_dir == first.state_dir
    assert _labels(again) == _labels(first)
    again.finish()
    assert M.maximal_independent_set(e, state_dir=state).state_dir != first.state_dir


def test_a_finished_run_leaves_no_edge_table(spark, tmp_path):
    state = tmp_path / "state"
    M.maximal_independent_set(_edges(spark, _tangle(14)), state_dir=str(state))
    assert list(state.glob("runs/*/status/round=*"))
    assert not list(state.glob("runs/*/edges/round=*"))


def test_jobs_find_their_folder_in_a_later_session(spark):
    session_folder = spark.sparkContext.getCheckpointDir().rsplit("/", 1)[1]
    assert session_folder not in work_dir(spark, "job")


def test_each_end_of_an_edge_is_hashed_once(spark, capsys):
    pairs = spark.range(100).select(F.col("id").alias("src"), (F.col("id") * 7 % 100).alias("dst")).distinct()
    M.contests(pairs, [], 42, 1, "md5").explain()
    assert capsys.readouterr().out.count("md5(") == 2
