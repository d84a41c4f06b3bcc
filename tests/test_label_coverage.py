"""Coverage of graph files by the labelling files that requests name for them."""

from graphsets.plans.edge_files import label_file_coverage

EDGES = {"g": ["1,2", "2,3", "2,3", "3,3", "bad"], "h": ["7,8"], "broken": ["no edge"], "unused": ["1,9"]}
LABELS = {"a": ["1,1", "2,-1", "2,-1", "3,-1"], "b": ["1,1", "1,-1", "4,5", "4,6", "x"], "empty": ["?"]}
PAIRS = [("g", "a"), ("g", "a"), ("g", "b"), ("h", "a"), ("h", "empty"), ("broken", "b"), ("g", "missing"), ("missing", "a")]


def _write(spark, folder):
    for name, files in (("edge_lines", EDGES), ("label_lines", LABELS)):
        rows = [(path, n, line) for path, lines in files.items() for n, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, "path STRING, line_no BIGINT, line STRING").write.parquet(f"{folder}/{name}.parquet")
    requests = [(n, ["verify", *pair]) for n, pair in enumerate(PAIRS)] + [(90, None), (91, ["verify", None, "a"]), (92, ["compute", "g", "a"])]
    frame = spark.createDataFrame(requests, "request_id BIGINT, args ARRAY<STRING>")
    frame.selectExpr("request_id", "timestamp'2024-01-01' AS submitted_at", "args").write.parquet(f"{folder}/job_requests.parquet")


def test_coverage_counts_each_pair_without_copying_its_graph(spark, tmp_path):
    _write(spark, tmp_path)
    found = label_file_coverage(spark, str(tmp_path))
    # graph vertices, labelled ids, missing, extra, other states, conflicting
    assert {(r[0], r[1]): tuple(r[2:]) for r in found.collect()} == {
        ("g", "a"): (3, 3, 0, 0, 0, 0),
        ("g", "b"): (3, 2, 2, 1, 1, 2),
        ("h", "a"): (2, 3, 2, 3, 0, 0),
        ("h", "empty"): (2, 0, 2, 0, 0, 0),
        ("broken", "b"): (0, 2, 0, 2, 1, 2),
    }
    assert "FullOuter" not in found._jdf.queryExecution().optimizedPlan().toString()
