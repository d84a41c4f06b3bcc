"""Corpus operators against brute force, exact round trips and held-out labels, and on odd rows."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from compare import data_dir
from graphsets.llm import exact_dedup, html_text, mixing, near_dedup, neighbours, packing, passages, quality, sharding
from graphsets.llm.digest_index import DigestIndex
from graphsets.llm.nnls import nnls
from graphsets.llm.url_lists import judge_captures
from graphsets.llm.vantage_tree import LEAF, VantageTree


def _prose(seed, n):
    """Made-up words, so that texts share none by chance."""
    return [f"w{random.Random(seed * 10_000 + i).randrange(10**9)}" for i in range(n)]


def test_mix_stays_within_one_block_of_its_targets(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").when(F.col("id") % 3 == 0, "b").alias("source"))
    rows = mixing.mix_sources(docs, {"a": 5, "b": 2}, rest_weight=3, block_rows=4).collect()
    assert len({r["doc_id"] for r in rows}) == len(rows) == 4000
    streams = [stream for _, stream in sorted({(r["block"], r["stream"]) for r in rows})]
    assert len(streams) == 1 + max(r["block"] for r in rows)
    taken = Counter()
    for slot, stream in enumerate(streams[:800], 1):  # no source has run out yet
        taken[stream] += 1
        assert all(abs(taken[s] - slot * share) < 1 for s, share in enumerate((0.5, 0.2, 0.3)))


def test_mix_odd_rows(odd):
    assert mixing.mix_sources(odd, {"a": 1}).count() == 7
    assert mixing.mix_sources(odd.limit(0), {"a": 1}).count() == 0


def test_shards_are_contiguous_and_balanced(spark, odd):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("text"))
    rows = sorted(sharding.shard(docs, shards=7, ranges=10).collect(), key=lambda r: r["doc_id"])
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    sizes = Counter()
    for r in rows:
        sizes[r["shard"]] += r["size"]
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 90
    for shard in range(7):
        assert [r["slot"] for r in rows if r["shard"] == shard] == list(range(sum(r["shard"] == shard for r in rows)))
    found = sharding.shard(odd, shards=2).collect()
    assert len({(r["shard"], r["slot"]) for r in found}) == 7
    assert sharding.shard(odd.limit(0)).count() == 0


def test_digest_index_finds_members_only():
    digests = np.random.default_rng(1).integers(0, 256, (5000, 32), np.uint8)
    index = DigestIndex(digests[:3000])
    assert (index.find(digests[:3000]) == np.arange(3000)).all()
    assert (index.find(digests[3000:]) == -1).all()


@pytest.mark.parametrize("history", ["true", "false", "doc_id < 4"])
def test_exact_duplicates(odd, history):
    rows = exact_dedup.exact_duplicates(odd, F.expr(history)).collect()
    assert len(rows) == 7
    groups = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in rows}
    assert groups[1] == groups[2] == groups[6] == (6, 3)  # the longest original text stays
    assert groups[3] == groups[4] == (3, 3)
    assert exact_dedup.exact_duplicates(odd.limit(0), F.lit(True)).count() == 0


def test_near_duplicates_match_brute_force(spark, odd):
    texts = []
    for group in range(12):
        words = _prose(group, 120)
        for copy in range(6):
            changed = list(words)
            for i in range(copy):
                changed[17 * i] = f"x{group}{copy}{i}"
            texts.append(" ".join(changed))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in (t.split() for t in texts)]
    want = [sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["links"] for r in near_dedup.near_duplicates(docs).orderBy("doc_id").collect()] == want
    classes = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(odd).collect()}
    assert classes == {1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 6}


def test_quality_agrees_with_held_out_labels(spark, odd):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality is not null")
    judged = quality.judge_documents(spark, folder).join(labels, "doc_id").collect()
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in judged]) > 0.97
    assert quality.score_quality(odd).where("doc_id < 5 and kept").count() == 5
    assert quality.score_quality(odd.limit(0)).count() == 0


def test_nnls_meets_its_optimality_conditions():
    rng = np.random.default_rng(0)
    a, b = rng.random((30, 90)), rng.random(30)
    x = nnls(a, b)
    slope = a.T @ (b - a @ x)
    assert x.min() >= 0 and slope.max() < 1e-6 and np.abs(slope[x > 0]).max() < 1e-6


def test_packing_is_an_exact_round_trip(spark, odd, tokenizer):
    docs = spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet").select("doc_id", "text")
    pieces = packing.pack(docs, tokenizer).orderBy("doc_id", "start").collect()
    ids = {}
    for p in pieces:
        assert p["start"] == len(ids.get(p["doc_id"], b"")) // 4
        ids[p["doc_id"]] = ids.get(p["doc_id"], b"") + p["ids"]
    plain = Tokenizer.from_file(tokenizer)
    for doc_id, text in docs.collect():
        assert np.frombuffer(ids[doc_id], "<u4").tolist() == plain.encode(text or "", add_special_tokens=False).ids + [2]
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == filled[p["sequence_id"]]
        filled[p["sequence_id"]] += p["length"]
    assert max(filled.values()) <= 4096 and sum(filled.values()) > 0.97 * 4096 * (len(filled) - 1)
    assert packing.pack(odd, tokenizer).where("start = 0").count() == 7
    assert packing.pack(odd.limit(0), tokenizer).count() == 0


def test_packed_sequences_follow_the_mix(spark):
    # Source "a" holds two thirds of the rows, but half of the mix until "b" runs out.
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "b").otherwise("a").alias("source"))
    mixed = mixing.mix_sources(docs, {"a": 1, "b": 1}).select(
        F.col("doc_id").alias("id"), "source", (F.col("block") * 4 + F.col("block_row")).alias("position"),
        (1 + F.pmod(F.xxhash64("doc_id"), F.lit(5000))).alias("tokens"),
    ).cache()
    pieces = packing.plan_pieces(mixed.drop("source")).join(mixed, "id").cache()
    sequences = pieces.agg(F.max("sequence_id")).first()[0] + 1
    assert pieces.select("sequence_id").distinct().count() == sequences
    assert pieces.agg(F.sum("length")).first()[0] == mixed.agg(F.sum("tokens")).first()[0] > 0.97 * 4096 * (sequences - 1)
    early = pieces.where(F.col("sequence_id") < sequences // 2).groupBy("source").agg(F.sum("length")).collect()
    share = dict(map(tuple, early))
    assert abs(share["a"] / sum(share.values()) - 0.5) < 0.03


def test_page_text():
    page = (
        "<html><head><title>T</title></head><body><nav><a href=x>Menu</a></nav><article><h1>Head &amp; line</h1>"
        "<p>First <b>bold</b>\n text, with enough words to be prose.<p>Second.</article><div class='comments'><p>No!</div>"
        "<footer>End</footer></body></html>"
    )
    assert html_text.main_text(page) == "Head & line First bold text, with enough words to be prose. Second."
    assert html_text.main_text("") == "" and len(html_text.main_text("<div>" * 20_000 + "x")) == 1


def test_page_text_in_several_containers():
    line = "A sentence of the article, which is long enough to be prose and goes on for a while, as articles do. "
    first, second = [f"{i} {line * 3}".strip() for i in range(6)], [f"{i} {line * 2}".strip() for i in range(6, 9)]
    part = lambda texts: "<div>" + "".join(f"<p>{text}</p>" for text in texts) + "</div>"
    links = "<ul>" + "<li><a href=x>Link</a></li>" * 8 + "</ul>"
    page = f"<body>{links}<div><h1>Title</h1>{part(first)}<div class='ad'>Buy!</div>{part(second)}</div>{links}</body>"
    assert html_text.main_text(page) == " ".join(["Title", *first, *second])
    assert html_text.main_text(f"<body>{links}{line * 3}<b>Bold</b> end.{part(first)}</body>") == " ".join([f"{line * 3}Bold end.", *first])


def test_page_text_keeps_all_of_the_article():
    body = (
        "<h2 id='related-work'>Related work</h2><p>Some prose of the article, long enough to count.</p><h2 id='search'>Search</h2>"
        "<p>More prose.</p><ul><li><a href=x>A reference that is one link</a></li></ul>"
    )
    want = "Related work Some prose of the article, long enough to count. Search More prose. A reference that is one link"
    rest = "<div class='site-footer'>End</div><div id='comments'><article>No!</article></div><form>Your name</form>"
    for around in ("<div class='layout has-sidebar'>%s</div>", "<form>%s</form>", "<div class='widget'>%s</div>"):
        assert html_text.main_text(around % f"<article>{body}</article>{rest}") == want
    assert html_text.main_text(f"<form><div>{body}</div>{rest}</form>") == want


def test_vantage_tree_is_exact_with_factor_one():
    rng = np.random.default_rng(2)
    vectors, queries = rng.normal(size=(3000, 8)) * rng.random((3000, 1)), rng.normal(size=(50, 8))
    scores = np.sort(VantageTree(vectors).search(queries, 10)[1], axis=1)
    assert np.allclose(scores, np.sort(queries @ vectors.T, axis=1)[:, -10:])


def test_vantage_tree_searches_many_queries_together_as_it_does_one(monkeypatch):
    rng = np.random.default_rng(3)
    # Whole numbers give the same products in any order of addition, and many equal ones.
    vectors = np.unique(rng.integers(-3, 4, size=(3000, 6)), axis=0).astype(float)
    queries = rng.integers(-3, 4, size=(300, 6)).astype(float)
    tree, count, partition = VantageTree(vectors), [], np.argpartition
    monkeypatch.setattr(np, "argpartition", lambda *args, **named: count.append(1) or partition(*args, **named))
    for factor in (1.0, 2.0, 4.0):
        alone = [tree.search(query[None], 10, factor) for query in queries]
        count.clear()
        together = tree.search(queries, 10, factor)
        # A few array operations for each part of the tree, whatever paths the queries take.
        assert len(count) <= 8 * len(vectors) / LEAF
        for one, all_ in zip(zip(*alone), together):
            assert (np.concatenate(one) == all_).all()


@pytest.mark.parametrize("size", [0, 1, 128, 129, 130])
def test_vantage_tree_of_few_vectors(size):
    vectors = np.random.default_rng(size).normal(size=(size, 3))
    rows, scores = VantageTree(vectors).search(np.ones((2, 3)), 131)
    for found, score in zip(rows, scores):
        assert sorted(found[found >= 0]) == list(range(size))
        assert np.allclose(score[found >= 0], vectors[found[found >= 0]].sum(axis=1)) and (score[found < 0] == -np.inf).all()
    assert len(VantageTree(vectors).search(np.ones((0, 3)), 5)[0]) == 0


@pytest.mark.parametrize("dimension", [4, 8, 16])
def test_nearest_finds_neighbours_of_structured_vectors(dimension):
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(10_000, dimension)) @ rng.normal(size=(dimension, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.append(np.arange(10_000), np.arange(0, 10_000, 50))
    asks = np.arange(len(ids)) >= 10_000
    found = neighbours._search(20, neighbours.FACTOR)(pa.table({"id": ids, "vector": list(vectors[ids]), "asks": asks}))
    got = set(zip(found["query_id"].to_pylist(), found["vec_id"].to_pylist()))
    scores = vectors[ids[asks]] @ vectors.T
    scores[np.arange(len(scores)), ids[asks]] = -np.inf
    want = {(q, v) for q, row in zip(ids[asks].tolist(), np.argsort(-scores, axis=1)[:, :20].tolist()) for v in row}
    assert len(got & want) >= 0.9 * len(want)


def test_nearest_breaks_ties_by_id_and_skips_unfit_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(40, None), (41, [0.0, 0.0]), (42, [float("nan"), 1.0]), (43, [None, 1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0, k=5)
    got = {(r["query_id"], r["rank"]): r["vec_id"] for r in found.collect()}
    assert [got[0, i] for i in range(1, 6)] == [1, 2, 3, 4, 5] and [got[20, i] for i in range(1, 6)] == [0, 1, 2, 3, 4]
    assert len(got) == 10


def test_captures_are_judged_by_the_entries_of_their_time(spark):
    events = spark.sql(
        "select * from values ('a', 'Bad.org', timestamp'2024-01-10', true), ('a', 'bad.org', timestamp'2024-02-10', false),"
        " ('b', 'ok.org/x/', timestamp'2024-01-01', true), ('b', null, null, true) t(list, entry, changed_at, listed)"
    )
    captures = spark.sql(
        "select * from values (1, 'http://www.sub.bad.org/q', timestamp'2024-01-10'), (2, 'http://bad.org', timestamp'2024-02-10'),"
        " (3, 'https://ok.org/x/y?z', timestamp'2025-01-01'), (4, 'https://ok.org/xy', timestamp'2025-01-01'), (5, null, null)"
        " t(lists, url, fetched_at)"
    )
    found = judge_captures(captures.withColumnRenamed("lists", "id"), events).orderBy("id").collect()
    assert [r["lists"] for r in found] == [["a"], [], ["b"], [], []]
    assert judge_captures(captures, events).columns == ["url", "fetched_at", "lists", "blocked"]


def test_list_entries_match_with_and_without_scheme_and_www(spark):
    events = spark.sql(
        "select list, entry, timestamp'2024-01-01' changed_at, true listed from values ('a', 'www.bad.org'), ('b', 'WWW.ok.org/en/'),"
        " ('c', 'https://www.far.org'), ('d', '.near.org'), ('e', 'www.com') t(list, entry)"
    )
    urls = ["http://www.bad.org/q", "https://bad.org", "http://www.ok.org/en/x", "http://ok.org/de", "http://far.org", "http://a.near.org", "http://x.com"]
    captures = spark.createDataFrame(list(enumerate(urls)), "id int, url string").withColumn("fetched_at", F.expr("timestamp'2024-02-01'"))
    found = judge_captures(captures, events).orderBy("id").collect()
    assert [r["lists"] for r in found] == [["a"], ["a"], ["b"], [], ["c"], ["d"], []]


def test_shared_passages(spark, odd):
    passage = _prose(99, 70)
    fuzzy = list(passage)
    fuzzy[35] = "other"
    texts = [_prose(1, 40) + passage + _prose(2, 50), _prose(3, 90), fuzzy + _prose(4, 10), _prose(5, 5) + passage, passage[:30]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in passages.shared_passages(docs).collect()}
    assert set(found) == {2, 3} and found[2]["source_ids"] == [0]
    assert (found[2]["first_word"], found[2]["words"]) == (0, 70) and (found[3]["first_word"], found[3]["words"]) == (5, 70)
    assert passages.shared_passages(odd).count() == 0


def test_passages_whose_parts_first_stand_in_different_documents(spark):
    passage = _prose(98, 60)
    texts = [passage[:30] + _prose(6, 20), _prose(7, 20) + passage[30:], _prose(8, 20) + passage, passage + _prose(9, 20)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = passages.shared_passages(docs).collect()
    assert [(r["doc_id"], r["first_word"], r["words"]) for r in found] == [(3, 0, 60)]
    assert 2 in found[0]["source_ids"]


def test_word_features_accept_nothing():
    assert quality.votes(pa.array([None, ""], pa.string())).shape == (2, 6)
