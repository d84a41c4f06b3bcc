"""Writing and reading labellings: one file, replaced folders, parallel per-key folders."""

import os

import pytest

from graphsets.sources import lines as L


def _data_files(folder):
    return [f for f in os.listdir(folder) if not f.startswith((".", "_"))]


def test_write_labels_single_file_replaces_folder(spark, tmp_path):
    target = str(tmp_path / "out")
    first = spark.createDataFrame([(i, 1 if i % 2 else -1) for i in range(100)], "id BIGINT, state INT").repartition(4)
    L.write_labels(first, target)
    second = spark.createDataFrame([(5, 1), (6, -1)], "id BIGINT, state INT")
    L.write_labels(second, target)
    assert len(_data_files(target)) == 1
    assert sorted(tuple(r) for r in L.read_labels(spark, target).collect()) == [(5, 1), (6, -1)]
    text = open(os.path.join(target, _data_files(target)[0])).read()
    assert sorted(text.split()) == ["5,1", "6,-1"]


def test_null_state_round_trip(spark, tmp_path):
    target = str(tmp_path / "out")
    df = spark.createDataFrame([(1, None), (2, 1)], "id BIGINT, state INT")
    L.write_labels(df, target)
    back = sorted(tuple(r) for r in L.read_labels(spark, target, allow_null_state=True).collect())
    assert back == [(1, None), (2, 1)]


def test_write_labels_by_gives_one_file_per_folder(spark, tmp_path):
    root = str(tmp_path / "by")
    rows = [(g, i, 1) for g in ("a/x.csv", "b") for i in range(20)]
    df = spark.createDataFrame(rows, "graph STRING, id BIGINT, state INT").repartition(5)
    L.write_labels_by(df, root, "graph")
    folders = sorted(d for d in os.listdir(root) if not d.startswith((".", "_")))
    assert len(folders) == 2
    for d in folders:
        assert len(_data_files(os.path.join(root, d))) == 1
    back = L.read_labels_by(spark, root, "graph")
    assert sorted(set(r["graph"] for r in back.collect())) == ["a/x.csv", "b"]
    assert back.count() == 40


def test_compute_then_verify_files_round_trip(spark, tmp_path):
    from graphsets.plans.jobs import compute_file, verify_file

    graph = tmp_path / "line_100.csv"
    graph.write_text("".join(f"{i},{i + 1}\n" for i in range(1, 100)) + "7,7\n")
    out = str(tmp_path / "labels")
    # An earlier output in the target folder is replaced.
    L.write_labels(spark.createDataFrame([(999, 1)], "id BIGINT, state INT"), out)
    result = compute_file(spark, str(graph), out)
    assert len(_data_files(out)) == 1
    back = sorted(tuple(r) for r in L.read_labels(spark, out).collect())
    assert len(back) == 100 and all(i != 999 for i, _ in back)
    assert sum(1 for _, s in back if s == 1) == 44
    strict = verify_file(spark, str(graph), out, require_complete=True, ignore_self_loops=True).collect()[0]
    assert (strict["is_mis"], strict["reason"]) == (True, "ok")
    default = verify_file(spark, str(graph), out).collect()[0]
    # The loop on vertex 7 counts against it only if 7 is a member.
    assert default["n_self_loop"] == (1 if dict(back)[7] == 1 else 0)
    assert result.summary().collect()[0]["total_vertices"] == 100


@pytest.mark.parametrize("read", [lambda e: e.select("dst").collect(), lambda e: e.count()])
def test_a_bad_line_fails_the_read_whichever_columns_are_used(spark, tmp_path, read):
    (tmp_path / "bad.csv").write_text("1,2\nx,3\n")
    with pytest.raises(Exception, match="invalid edge line"):
        read(L.read_edges(spark, str(tmp_path / "bad.csv")))
