"""Grouping spelling variants: words one edit apart, found by walking a trie of the vocabulary."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphsets.llm.common import Scratch, stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A text with only A to Z in lower case."""
    is_ascii = F.char_length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def letter_runs(text: Column, min_length: int = 1) -> Column:
    """The whole runs of Latin letters of a text that have ``min_length`` or more."""
    return F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))


def _levels(first: int, longest: int) -> Iterator[tuple[int, int]]:
    """The trie's levels: the depth of their nodes and the length of their edges.

    Edges have one letter where many words share a node, and more and more further down, so that
    even very long words end after a few levels.
    """
    depth = first
    while depth < longest:
        step = 1 if depth < 8 else depth // 2
        yield depth, step
        depth += step


def _mark(ending: Column) -> Column:
    """One of 64 bits, by a hash."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(ending), F.lit(64)).cast("int"))


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """All pairs of distinct ``word`` rows that differ by one inserted, deleted or replaced code point.

    States (word, what is left of it, node, edits) walk a trie of all words, joined with its edges level by
    level. One letter may be replaced or deleted on the way, and a state that ends at another word is a
    pair; insertions are the same pairs from the other side.
    A first half that holds the edit leaves the second half unchanged. So each word starts with its
    first half matched, and again from behind with all words reversed: only deep nodes, which few
    words share, are ever searched for edits. Returns ``word, near``, each pair in both directions.
    """
    length = F.char_length("text")
    with Scratch(words.sparkSession, "spelling") as scratch:
        forward, backward = [words.select(F.lit(side).alias("back"), text.alias("text")) for side, text in ((False, F.col("word")), (True, F.reverse("word")))]
        texts = scratch.stage(forward.unionByName(backward).where(length >= min_length))
        longest = texts.agg(F.max(length)).first()[0] or 0
        moving, ended = None, []
        for depth, step in _levels(min_length // 2, longest):
            node, label = F.substring("text", 1, depth), F.substring("text", depth + 1, step)
            edges = texts.where(length > depth).groupBy("back", node.alias("node"), label.alias("label")).agg(
                F.max(length == depth + F.char_length(label)).alias("is_word"),
                F.bit_or(_mark(F.substr("text", F.lit(depth + step + 1)))).alias("endings"),
            )
            # A word enters at the deepest level within its first half.
            starts = texts.where((F.floor(length / 2) >= depth) & (F.floor(length / 2) < depth + step)).select(
                "back", "text", F.substr("text", F.lit(depth + 1)).alias("rest"), node.alias("node"), F.lit(0).alias("edits")
            )
            states = starts if moving is None else moving.unionByName(starts)
            # The edge's letters against as many of the rest (for one replaced) or one more (for one deleted).
            # What then remains must be equal, so that most states end where no such ending is below the edge.
            shift = F.explode(F.when(F.col("edits") == 0, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
            tries = states.select("*", shift.alias("shift")).withColumn("ending", _mark(F.substr("rest", F.col("shift") + step + 1)))
            same_node = (tries["back"] == edges["back"]) & (tries["node"] == edges["node"])
            tried = tries.join(edges, same_node & (F.col("endings").bitwiseAND(F.col("ending")) != 0))
            taken = F.char_length("label") + F.col("shift")
            cost = F.levenshtein("label", F.substr("rest", F.lit(1), taken), 1)  # -1 if above 1
            useful = (F.char_length("rest") >= taken) & (cost >= 0) & (F.col("edits") + cost <= 1)
            moving = scratch.stage(
                tried.where(useful).select(
                    tries["back"], "text", F.substr("rest", taken + 1).alias("rest"), F.concat(tries["node"], "label").alias("node"),
                    (F.col("edits") + cost).alias("edits"), "is_word",
                )
            )
            ended.append(moving.where(F.col("is_word") & (F.col("edits") == 1) & (F.col("rest") == "")))
            moving = moving.drop("is_word")
        found = texts.select("back", "text", F.col("text").alias("node")).limit(0)
        for pairs in ended:
            found = found.unionByName(pairs.select("back", "text", "node"))
        turned = [F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)) for c in ("text", "node")]
        one_way = found.select(turned[0].alias("word"), turned[1].alias("near"))
        other_way = one_way.select(F.col("near").alias("word"), F.col("word").alias("near"))
        return stage(one_way.unionByName(other_way).distinct(), "near_words")


def spelling_variants(occurrences: DataFrame, word: str = "word", min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The usual form of each word of a corpus, from one row for each occurrence.

    Words have ``min_length`` or more code points and ``min_count`` or more occurrences; shorter,
    rarer and null ones take no part. The form of a word is its near word (see :func:`near_words`)
    with the most occurrences, ties to the first in code-point order, if it occurs at least
    ``ratio`` times as often as the word itself. Following forms to the last gives its root.

    Returns one row per word: ``word, form, root, n, n_near, form_n``. A word without a form is its
    own root, and has null in ``form`` and ``form_n``.
    """
    if min_length < 2 or ratio < 2:
        raise ValueError("min_length and ratio must be 2 or more")
    counted = occurrences.select(F.col(word).alias("word")).where(F.char_length("word") >= min_length).groupBy("word")
    words = stage(counted.agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    near = near_words(words, min_length).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("fewest"), F.col("near").alias("form"))).alias("best")
    )
    joined = words.join(best, "word", "left").select("word", "n", "n_near", "best.form", (-F.col("best.fewest")).alias("form_n"))
    taken = F.col("form_n") >= F.lit(ratio) * F.col("n")
    forms = stage(
        joined.select(
            "word", F.when(taken, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(taken, F.col("form_n")).alias("form_n"),
        ),
        "forms",
    )
    # Counts grow at every step, so chains are short; each round doubles the steps that are followed.
    roots = forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    with Scratch(words.sparkSession, "roots") as scratch:
        while True:
            ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
            longer = scratch.stage(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
            roots = longer.select("word", "root")
            if longer.where(F.col("further").isNotNull()).isEmpty():
                break
        roots = stage(roots, "roots")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
