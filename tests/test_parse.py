"""Strict line parsing: the accepted forms and every kind of rejected line."""

import pytest
from pyspark.sql import functions as F

from graphsets.functions.parse import parse_pair
from graphsets.sources import lines as L

# (line, expected (first, second) or None when invalid)
EDGE_CASES = [
    ("1,2", (1, 2)),
    ("1,2\r", (1, 2)),
    ("+1,-2", (1, -2)),
    ("1,2,9", (1, 2)),
    ("1,2,", (1, 2)),
    ("007,08", (7, 8)),
    ("-9223372036854775808,9223372036854775807", (-9223372036854775808, 9223372036854775807)),
    ("1", None),
    ("1,", None),
    (",2", None),
    ("1, 2", None),
    (" 1,2", None),
    ("1\t,2", None),
    ("", None),
    ("src,dst", None),
    ('"1","2"', None),
    ("1.0,2", None),
    ("0x10,2", None),
    ("1;2", None),
    ("# comment", None),
    ("9223372036854775808,1", None),
    ("1,2\r\r", None),
    ("1,2\n", None),
    ("+,1", None),
]


def _parse(spark, rows, second_type):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i INT, line STRING")
    p = parse_pair(F.col("line"), second_type)
    got = df.select("i", p["first"].alias("a"), p["second"].alias("b"), p["valid"].alias("v")).collect()
    return {r["i"]: ((r["a"], r["b"]) if r["v"] else None) for r in got}


def test_edge_lines(spark):
    got = _parse(spark, [c[0] for c in EDGE_CASES], "bigint")
    for i, (line, expected) in enumerate(EDGE_CASES):
        assert got[i] == expected, repr(line)


def test_label_states_must_fit_32_bits(spark):
    cases = [("5,1", (5, 1)), ("5,-1", (5, -1)), ("5,7", (5, 7)), ("5,2147483648", None), ("5,1.0", None), ("5,-1 ", None)]
    got = _parse(spark, [c[0] for c in cases], "int")
    for i, (line, expected) in enumerate(cases):
        assert got[i] == expected, repr(line)


def test_parse_edge_lines_keeps_every_row(spark):
    lines = spark.createDataFrame(
        [("a", 1, "1,2"), ("a", 2, "x"), ("b", 1, "3,3")], "path STRING, line_no BIGINT, line STRING"
    )
    rows = sorted(tuple(r) for r in L.parse_edge_lines(lines).collect())
    assert rows == [("a", 1, 1, 2, True), ("a", 2, None, None, False), ("b", 1, 3, 3, True)]


def test_file_quality_and_conflicts(spark):
    lines = spark.createDataFrame(
        [("f", 1, "1,1"), ("f", 2, "2,-1"), ("f", 3, "1,1"), ("f", 4, "2,1"), ("g", 1, "x"), ("g", 2, "3,1")],
        "path STRING, line_no BIGINT, line STRING",
    )
    parsed = L.parse_label_lines(lines)
    q = {r["path"]: r for r in L.file_quality(parsed).collect()}
    assert (q["f"]["bad_lines"], q["f"]["accepted"]) == (0, True)
    assert (q["g"]["bad_lines"], q["g"]["first_bad_line"], q["g"]["accepted"]) == (1, 1, False)
    c = {r["path"]: r for r in L.label_conflicts(parsed).collect()}
    assert set(c) == {"f"}
    assert (c["f"]["conflicting_ids"], c["f"]["first_conflict_line"]) == (1, 4)


def test_conflicts_among_many_states(spark, tmp_path):
    rows = [("f", 1, "1,1"), ("f", 2, "1,1"), ("f", 5, "1,0"), ("f", 4, "1,-1"), ("f", 3, "2,1"), ("f", 9, "2,7"), ("f", 6, "x"), ("g", 1, "1,0")]
    lines = spark.createDataFrame([*rows, *rows], "path STRING, line_no BIGINT, line STRING")
    L.parse_label_lines(lines).write.parquet(str(tmp_path / "label_lines"))
    found = L.label_conflicts(spark.read.parquet(str(tmp_path / "label_lines")))
    assert [tuple(r) for r in found.collect()] == [("f", 2, 4)]
    # All lines meet the conflicting ids only, and are not compared with themselves.
    assert found._jdf.queryExecution().optimizedPlan().collectLeaves().toString().count("valid#") == 1
    assert L.label_conflicts(L.parse_label_lines(lines.where("path = 'g'"))).collect() == []


def test_read_edges_from_files(spark, tmp_path):
    (tmp_path / "g.csv").write_text("1,2\n2,3\r\n3,1,extra\n")
    rows = sorted(tuple(r) for r in L.read_edges(spark, str(tmp_path / "g.csv")).collect())
    assert rows == [(1, 2), (2, 3), (3, 1)]


def test_read_edges_rejects_a_bad_line(spark, tmp_path):
    (tmp_path / "g.csv").write_text("1,2\n1, 2\n")
    with pytest.raises(Exception, match="invalid edge line"):
        L.read_edges(spark, str(tmp_path / "g.csv")).collect()
