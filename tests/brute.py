"""A plain-Python statement of the seeded rounds, used as an independent check."""

from __future__ import annotations

import hashlib
from collections import defaultdict


def md5_priority(seed, round_no, vertex):
    return hashlib.md5(f"{seed}:{round_no}:{vertex}".encode()).hexdigest()


def seeded_rounds(edges, seed=42, vertices=(), priority=md5_priority):
    """Labels {id: (state, decided_round)} of the seeded set, computed directly."""
    adj = defaultdict(set)
    ids = set(vertices)
    for a, b in edges:
        ids.update((a, b))
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    undecided = set(ids)
    out = {}
    r = 0
    while undecided:
        r += 1
        pr = {v: priority(seed, r, v) for v in undecided}
        winners = {v for v in undecided if all((pr[v], v) > (pr[u], u) for u in adj[v] if u in undecided)}
        excluded = {u for v in winners for u in adj[v] if u in undecided} - winners
        for v in winners:
            out[v] = (1, r)
        for v in excluded:
            out[v] = (-1, r)
        undecided -= winners | excluded
    return out


def is_maximal_independent(edges, labels):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    members = {v for v, (s, _) in labels.items() if s == 1}
    independent = all(not (adj[v] & members) for v in members)
    maximal = all(v in members or (adj[v] & members) for v in labels)
    return independent and maximal
