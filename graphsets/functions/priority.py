"""Per-round vertex priorities for the randomized set computation.

A priority is a pure function of (seed, round, id), so every engine and
every partitioning computes the same value and a run can be repeated or
resumed exactly. Two hashers are offered:

* ``md5``: the lowercase hex MD5 digest of the text ``"{seed}:{round}:{id}"``
  (id in decimal, with a leading ``-`` when negative), compared as text.
  Any SQL engine can reproduce it, which makes results checkable.
* ``xxhash64``: Spark's 64-bit xxHash of (seed, round, id), compared as a
  signed number. Cheaper to compute; gives a different but equally valid set.

Ties between equal priorities are broken by the larger id.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASHERS = ("md5", "xxhash64")


def _as_column(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def priority(id_col: Column, seed, round_no, hasher: str = "md5") -> Column:
    """Priority of the vertex ``id_col`` in round ``round_no`` under ``seed``.

    ``seed`` and ``round_no`` may be plain values or columns (a column seed
    lets one job run several seeds side by side).
    """
    seed_c = _as_column(seed)
    round_c = _as_column(round_no)
    if hasher == "md5":
        text = F.concat_ws(":", seed_c.cast("string"), round_c.cast("string"), id_col.cast("string"))
        return F.md5(text)
    if hasher == "xxhash64":
        return F.xxhash64(seed_c, round_c, id_col.cast("long"))
    raise ValueError(f"unknown hasher {hasher!r}; expected one of {HASHERS}")


def beats(p_a: Column, id_a: Column, p_b: Column, id_b: Column) -> Column:
    """True when vertex a outranks vertex b: higher priority, else larger id.

    Compared as pairs, which name each priority, and so work it out, only once.
    """
    a, b = (F.struct(p.alias("priority"), i.alias("id")) for p, i in ((p_a, id_a), (p_b, id_b)))
    return a > b
