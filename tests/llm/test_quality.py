"""The quality classifier where most documents are poor, and its choice of training rows at any size."""

import random

import pytest

from graphsets.llm import quality


@pytest.mark.parametrize("rows", [10_000, 10**9, 5 * 10**10, 10**15])
def test_training_rows_are_picked_at_any_size(rows):
    share = (quality.training_bound(rows, 5_000) + 2**63) / 2**64
    assert share * rows == pytest.approx(5_000, rel=1e-3)


def test_small_tables_are_trained_on_whole():
    assert quality.training_bound(0, 5_000) == quality.training_bound(5_000, 5_000) == 2**63 - 1


def test_texts_without_content_are_kept_among_poor_ones(spark):
    """Made-up prose and junk: nine of ten documents are poor, some have no text."""
    rng = random.Random(2)
    prose = "the old man walked to the river and sat in the shade of a tree as it was hot and he was tired".split()
    rows = [(i, " ".join(" ".join(rng.choices(prose, k=9)).capitalize() + "." for _ in range(5))) for i in range(40)]
    rows += [(100 + i, " ".join(rng.choice(["@@##", "BUY", "$$%%", "NOW"]) * 2 for _ in range(40))) for i in range(360)]
    rows += [(900 + i, None if i % 2 else "") for i in range(14)]
    judged = {r["doc_id"]: r for r in quality.score_quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(judged[i]["poor"] == 0 and judged[i]["kept"] for i in range(900, 914))
    assert sum(judged[i]["kept"] for i in range(40)) >= 36
    assert not any(judged[100 + i]["kept"] for i in range(360))
