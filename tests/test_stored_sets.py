"""Jobs that report on computed sets: hubs per round, and label folders read back from storage."""

import random
import shutil
from collections import Counter

import xxhash

from brute import seeded_rounds
from graphsets.plans import edge_files, follow_graph
from graphsets.sources.deliveries import Deliveries


def _fast_priority(seed, round_no, vertex):
    state = 42
    for value, size in ((seed, 4), (round_no, 4), (vertex, 8)):
        state = xxhash.xxh64_intdigest(value.to_bytes(size, "little", signed=True), state)
    return state - 2**64 if state >= 2**63 else state


def test_hubs_per_round_match_brute_force(spark, tmp_path):
    assert _fast_priority(42, 1, 7) == 1503509669294163454
    rng = random.Random(21)
    pairs = [(rng.randint(0, 900), rng.randint(0, 900)) for _ in range(2_500)]
    rows = [(a, b, None, None) for a, b in pairs]
    schema = "src BIGINT, dst BIGINT, followed_at TIMESTAMP, ingested_at TIMESTAMP"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "follow_edges.parquet"))
    ends = Counter(v for pair in pairs for v in pair)
    hubs = {v for v, n in ends.items() if n * 1000 > len(pairs)}
    labels = seeded_rounds(pairs, priority=_fast_priority)
    want = [
        (
            r,
            sum(1 for _, at in labels.values() if at == r),
            sum(1 for v in hubs if labels[v][1] == r),
            sum(1 for v in hubs if labels[v][1] > r),
        )
        for r in range(1, max(at for _, at in labels.values()) + 1)
    ]
    assert 0 < len(hubs) < len(labels)
    assert sorted(tuple(r) for r in follow_graph.mis_hub_rounds(spark, str(tmp_path)).collect()) == want


def test_stored_labels_are_checked_as_they_are(spark, tmp_path):
    lines = [("a.csv", 1, "1,2"), ("a.csv", 2, "2,3"), ("b.csv", 1, "7,7"), ("bad.csv", 1, "x,1")]
    spark.createDataFrame(lines, "path STRING, line_no BIGINT, line STRING").write.parquet(
        str(tmp_path / "edge_lines.parquet")
    )
    out = tmp_path / "out"

    def check():
        found = edge_files.verify_computed_files(spark, str(tmp_path), str(out)).collect()
        return {r["path"]: (r["vertices"], r["labelled"], r["is_mis"], r["n_unlabelled"]) for r in found}

    assert check() == {"a.csv": (3, 3, True, 0), "b.csv": (1, 1, True, 0)}
    (lost,) = out.glob("labels/*/graph=b.csv")
    shutil.rmtree(lost)  # a folder lost from storage
    assert check() == {"a.csv": (3, 3, True, 0), "b.csv": (1, 0, False, 1)}


def test_rejected_and_replaced_files_leave_nothing_behind(spark, tmp_path):
    """Files delivered again, as made up here: one grows, one is spoilt, one is mended, one does not come again."""
    edges, labels = str(tmp_path / "edges"), str(tmp_path / "labels")

    def deliver(files):
        rows = [(path, no, line) for path, lines in files.items() for no, line in enumerate(lines, 1)]
        lines = spark.createDataFrame(rows, "path STRING, line_no BIGINT, line STRING")
        edge_files.load_edge_lines(spark, lines, edges)
        edge_files.compute_edge_lines(spark, lines, labels)
        return {r["path"]: tuple(r)[1:] for r in edge_files.stored_files(spark, edges, labels).collect()}

    first = deliver({"grows": ["1,2"], "spoilt": ["1,2", "2,3"], "mended": ["x"], "stays": ["5,5"]})
    assert first == {"grows": (1, 2, 1, 0), "spoilt": (2, 3, first["spoilt"][2], 0), "mended": (0, 0, 0, 1), "stays": (1, 1, 1, 0)}
    second = deliver({"grows": ["1,2", "3,3"], "spoilt": ["1,2", "", "?"], "mended": ["8,9"]})
    assert second == {"grows": (2, 3, 2, 0), "spoilt": (0, 0, 0, 2), "mended": (1, 2, 1, 0), "stays": (1, 1, 1, 0)}
    assert {r["path"] for r in edge_files.stored_edges(spark, edges).collect()} == {"grows", "mended", "stays"}
    # A delivery that was stopped before its end changes nothing for readers.
    lines = spark.createDataFrame([("stays", 1, 1, 2)], "path STRING, line_no BIGINT, src BIGINT, dst BIGINT")
    lines.write.parquet(Deliveries(spark, edges).folder("edges", "stopped"))
    assert edge_files.stored_edges(spark, edges).where("path = 'stays'").count() == 1


def test_replaced_deliveries_are_not_read(spark, tmp_path):
    """Two deliveries of the same made-up files: readers open the second one's folders only."""
    edges, labels = str(tmp_path / "edges"), str(tmp_path / "labels")
    for line in ("1,2", "2,3"):
        lines = spark.createDataFrame([("a", 1, line), ("b", 1, line)], "path STRING, line_no BIGINT, line STRING")
        last = edge_files.load_edge_lines(spark, lines, edges)
        edge_files.compute_edge_lines(spark, lines, labels)
    opened = [f for f in edge_files.stored_edges(spark, edges).inputFiles() if "/edges/edges/" in f]
    assert opened and all(f"delivery={last}" in f for f in opened)
    opened = [f for f in edge_files.stored_labels(spark, labels).inputFiles() if "/labels/labels/" in f]
    assert len({f.split("delivery=")[1].split("/")[0] for f in opened}) == 1
    assert sorted(tuple(r)[:2] for r in edge_files.stored_labels(spark, labels).collect()) == [("a", 2), ("a", 3), ("b", 2), ("b", 3)]
