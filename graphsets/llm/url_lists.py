"""Checking crawled URLs against dated lists of domains and paths.

List entries come and go. An entry's events become intervals in which it was on the list, and a
capture is judged by the entries that were active when it was fetched, not by today's lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphsets.llm.common import with_columns

#: Captures of one host are dealt to so many tasks, and list entries are copied to each.
SALTS = 16


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """The host of a URL or list entry in lower case, and the parts of its path.

    Scheme, user, port and a leading ``www.`` may each be there or not; they don't count. The
    ``www`` of a host like ``www.com`` is its name and stays.
    """
    bare = F.regexp_replace(F.trim(url), r"^(?i:[a-z][a-z0-9+.-]*:)?//", "")
    host = F.regexp_replace(F.lower(F.substring_index(bare, "/", 1)), r"^.*@|:[0-9]*$|\.$", "")
    path = F.filter(F.split(F.regexp_replace(bare, r"^[^/]*", ""), "/"), lambda part: part != "")
    return F.regexp_replace(host, r"^www\.(?=[^.]+\.)", ""), path


def url_keys(url: Column) -> Column:
    """All list entries that would cover a URL, as an array.

    These are its host and the host's parent domains (``news.example.com``, ``example.com``,
    ``com``), and each of these followed by a leading part of the path (``example.com/a/b``).
    Scheme, user, port, a leading ``www.``, query and fragment don't count; the host's case neither.
    """
    host, path = _host_and_path(F.regexp_replace(url, r"[?#].*$", ""))
    labels = F.split(host, r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.concat(F.array(F.lit("")), F.transform(path, lambda _, i: F.concat(F.lit("/"), F.array_join(F.slice(path, F.lit(1), i + 1), "/"))))
    keys = F.flatten(F.transform(domains, lambda domain: F.transform(paths, lambda part: F.concat(domain, part))))
    return F.when(host != "", keys).otherwise(F.array().cast("array<string>"))


def active_intervals(events: DataFrame) -> DataFrame:
    """When each entry was on its list: ``list, entry, active_from, active_to`` (null: still is).

    ``events`` has ``list``, ``entry``, ``changed_at`` and ``listed`` (true when the entry is added,
    false when it is removed). Entries are written like URLs, with or without scheme and ``www.``;
    spellings that differ only in these are one entry. Events without an entry or time are ignored.
    Of events at the same time a removal counts last. Repeated additions give adjoining intervals.
    """
    history = Window.partitionBy("list", "entry").orderBy("changed_at", F.desc("listed"))
    host, path = _host_and_path(F.col("entry"))
    entry = F.array_join(F.concat(F.array(F.regexp_replace(host, r"^\.", "")), path), "/")
    named = events.select("list", "changed_at", "listed", entry.alias("entry"))
    return (
        named.where("entry != '' and changed_at is not null and listed is not null")
        .select("list", "entry", "listed", F.col("changed_at").alias("active_from"), F.lead("changed_at").over(history).alias("active_to"))
        .where("listed and (active_to is null or active_from < active_to)")
        .drop("listed")
    )


def judge_captures(captures: DataFrame, events: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """Add ``lists``, the sorted names of all lists that covered a capture's URL when it was fetched.

    Also adds ``blocked``, whether there is any. Each capture keeps its row; a column already named
    like an added one is replaced. A null URL or time is covered by nothing. Equal captures get
    equal results.
    """
    rows = captures.select(F.struct("*").alias("row"), F.col(url).alias("url"), F.col(fetched_at).alias("at"))
    salt = F.pmod(F.xxhash64("url", "at"), F.lit(SALTS))
    wanted = (
        rows.where("url is not null and at is not null")
        .groupBy("url", "at").agg(F.first(salt).alias("salt"))
        .select("url", "at", "salt", F.explode(url_keys(F.col("url"))).alias("entry"))
    )
    spread = active_intervals(events).select("*", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")).alias("salt"))
    active = (F.col("at") >= F.col("active_from")) & (F.col("active_to").isNull() | (F.col("at") < F.col("active_to")))
    covered = wanted.join(spread, ["entry", "salt"]).where(active).groupBy("url", "at").agg(
        F.sort_array(F.collect_set("list")).alias("lists")
    )
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return with_columns(rows.join(covered, ["url", "at"], "left"), "row", lists=lists, blocked=F.size(lists) > 0)
