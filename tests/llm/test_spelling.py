"""Spelling variants against brute force over made-up words, long words and odd rows."""

import random
from collections import Counter

from pyspark.sql import functions as F

from graphsets.llm.spelling import letter_runs, lower_ascii, near_words, spelling_variants


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _brute(counts, min_length=6, min_count=5, ratio=5):
    words = {w: n for w, n in counts.items() if w and len(w) >= min_length and n >= min_count}
    near = {w: [x for x in words if _one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x)) for w in words if near[w]}
    form = {w: b for w, b in best.items() if words[b] >= ratio * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def _counted(spark, counts):
    rows = spark.createDataFrame(list(counts.items()), "word string, times int")
    return rows.select("word", F.lit(1).alias("text"), F.lit(1).alias("node"), F.explode(F.sequence(F.lit(1), "times")).alias("n"))


def test_variants_match_brute_force(spark):
    rng = random.Random(3)
    bases = ["".join(rng.choice("abé") for _ in range(rng.choice([5, 6, 7, 9, 13, 30]))) for _ in range(60)]
    counts = Counter()
    for _ in range(500):
        word = list(rng.choice(bases))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randrange(2)] = rng.choice(["", "a", "b", "é", "c"])
        counts["".join(word)] += rng.choice([1, 3, 10, 60, 400])
    got = spelling_variants(_counted(spark, counts)).collect()
    assert len(got) == len({r["word"] for r in got})
    want = _brute(counts)
    assert {tuple(r) for r in got} == want
    assert any(root != form for _, form, root, *_ in want if form)  # some chains have several steps


def test_edits_anywhere_in_long_words(spark):
    rng = random.Random(4)
    word = "".join(rng.choice("abcdefgh") for _ in range(3000))
    edited = [word[:at] + c + word[at + cut :] for at in (0, 1, 1499, 1500, 1501, 2998, 2999) for c, cut in (("z", 1), ("z", 0), ("", 1))]
    words = sorted({word, *edited, word + "z"})
    found = {(r["word"], r["near"]) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string"), 6).collect()}
    assert found == {(a, b) for a in words for b in words if _one_edit(a, b)}


def test_odd_rows(spark):
    rows = spark.createDataFrame([(None,)] * 9 + [("",)] * 9 + [("abcdef",)] * 9 + [("short",)] * 9 + [("seldom",)] * 4, "word string")
    assert [tuple(r) for r in spelling_variants(rows).collect()] == [("abcdef", None, "abcdef", 9, 0, None)]
    assert spelling_variants(rows.limit(0)).count() == 0


def test_letter_runs(spark):
    texts = spark.createDataFrame([("ÉTUDE, naïve-x2y Āb中 A",), (None,), ("",)], "text string")
    assert [r[0] for r in texts.select(letter_runs(lower_ascii(F.col("text")))).collect()] == [["Étude", "naïve", "x", "y", "b", "a"], None, []]
