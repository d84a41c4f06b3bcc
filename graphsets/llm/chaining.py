"""Chains of matches between two word sequences, and their alignment."""

from __future__ import annotations

import numpy as np


def chains(at: np.ndarray, there: np.ndarray, worth: float, gap_cost: float) -> list[list[int]]:
    """Split matches into collinear chains, best first; each is a list of indices.

    Match ``i`` says that position ``at[i]`` of one text is like ``there[i]`` of the other. In a
    chain both ascend. A match adds ``worth``, and every word passed on either side since the one
    before costs ``gap_cost``. The best match to go on from is found with a Fenwick tree of
    maxima over ``there``, so ``n`` matches take ``n log n`` steps.
    """
    order = np.lexsort((-there, at)).tolist()  # equal positions: the later target first, so they never chain
    ranks = (np.unique(there, return_inverse=True)[1].ravel() + 1).tolist()
    size = max(ranks, default=0)
    best: list[tuple[float, int]] = [(-np.inf, -1)] * (size + 1)
    walked = ((at + there) * gap_cost).tolist()
    before, score = [-1] * len(at), [0.0] * len(at)
    for i in order:
        top, k = (-np.inf, -1), ranks[i] - 1
        while k > 0:
            top = max(top, best[k])
            k -= k & -k
        gain = top[0] - walked[i]
        if gain > 0:
            before[i] = top[1]
        score[i] = worth + max(gain, 0.0)
        entry, k = (score[i] + walked[i], i), ranks[i]
        while k <= size:
            if best[k] < entry:
                best[k] = entry
            k += k & -k
    used, found = [False] * len(at), []
    for i in sorted(order, key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            found.append(chain[::-1])
    return found


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many words two short sequences have in common, in order."""
    if len(a) == len(b):
        same = int((a == b).sum())
        if same >= len(a) - 2:
            return same
    row = np.zeros(len(b) + 1, np.int64)
    for word in a:  # longest common subsequence, one row at a time
        row[1:] = np.maximum(row[1:], row[:-1] + (b == word))
        row = np.maximum.accumulate(row)
    return int(row[-1])


def _extend(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """How far two sequences stay alike from their start, and how many words match there."""
    n = min(len(a), len(b))
    if not n:
        return 0, 0
    same = a[:n] == b[:n]
    score = np.cumsum(np.where(same, 1, -2))
    lost = np.flatnonzero(np.maximum.accumulate(np.maximum(score, 0)) - score > 6)
    score = score[: lost[0]] if len(lost) else score
    length = int(score.argmax()) + 1 if score.max(initial=0) > 0 else 0
    return length, int(same[:length].sum())


def align(a: np.ndarray, b: np.ndarray, at: np.ndarray, there: np.ndarray, k: int) -> tuple[int, int, float]:
    """Align two word sequences along a chain of shared runs of ``k`` words.

    Returns where the alike part of ``a`` starts and ends, and the share of its words that match.
    """
    left, matched = _extend(a[: at[0]][::-1], b[: there[0]][::-1])
    end_a, end_b = at[0], there[0]
    for x, y in zip(at, there):
        if x > end_a and y > end_b:
            matched += _common(a[end_a:x], b[end_b:y])
        skip = max(end_a - x, end_b - y, 0)  # runs may overlap
        matched += max(0, k - skip)
        end_a, end_b = max(end_a, x + k), max(end_b, y + k)
    right, more = _extend(a[end_a:], b[end_b:])
    start, end = int(at[0] - left), int(end_a + right)
    longer = max(end - start, int(end_b - there[0]) + left + right)
    return start, end, (matched + more) / longer
