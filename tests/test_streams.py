"""Streaming jobs: results equal a batch computation, and a rerun changes nothing."""

import datetime as dt
import random

from pyspark.sql import functions as F
from graphsets.operators import graph as G
from graphsets.operators import verify as V
from graphsets.operators.repair import repair_mis
from graphsets.operators import mis as M
from graphsets.sources.buckets import BucketTable


def test_repair_resolves_conflicts_and_uncovers_neighbours(spark):
    old = spark.createDataFrame([(1, 2), (3, 4), (5, 6)], "src BIGINT, dst BIGINT")
    labels = M.maximal_independent_set(old).labels
    members = [r["id"] for r in labels.where("state = 1").collect()]
    # New edges: one joining two members, one bringing a new vertex.
    new = spark.createDataFrame([(members[0], members[1]), (7, 8)], "src BIGINT, dst BIGINT")
    repaired = repair_mis(labels, old, new)
    states = G.resolve_labels(repaired.select("id", "state"))
    verdict = V.verify_mis(states, old.unionByName(new), require_complete=True).collect()[0]
    assert verdict["reason"] == "ok"
    assert repaired.count() == 8


def test_bucket_table_touches_only_its_buckets(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), "id BIGINT, n BIGINT")
    assert (table.batch, table.read().count()) == (-1, 0)
    rows = spark.range(5000).withColumn("n", F.lit(1).cast("long"))
    table.upsert(rows, 0, add="n")
    before = set(table.read().inputFiles())
    some = rows.where("id < 10")
    table.upsert(some, 1, add="n")
    table.upsert(some, 1, add="n")  # a replay adds nothing
    assert table.read().groupBy("n").count().orderBy("n").collect() == [(1, 4990), (2, 10)]
    assert len(before - set(table.read().inputFiles())) <= 10
    assert len(table.lookup(some).inputFiles()) <= 10
    table.upsert(some.withColumn("n", F.lit(7).cast("long")), 2)
    assert {tuple(r) for r in table.lookup(rows.where("id IN (3, 12)")).collect()} == {(3, 7), (12, 1)}


def test_appended_rows_stay_in_few_folders(spark, tmp_path):
    table = BucketTable(spark, str(tmp_path), "id BIGINT, nbr BIGINT")
    for batch in range(14):
        table.append(spark.createDataFrame([(5, batch)], table.schema), batch)
    assert sorted(r["nbr"] for r in table.read().collect()) == list(range(14))
    assert len(table.read().inputFiles()) < 12
