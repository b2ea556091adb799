"""URL filtering against lists whose entries change over time.

A list is a log: on a date an entry is put on the list or taken off it.  The
log becomes validity intervals, and each capture is judged by the entries
that were active when it was fetched, not by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PREFIX = r"(?i)^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?"


def _address(url: Column) -> Column:
    """``host/path`` of a URL or list entry: no scheme, user, port, query, fragment or end slash."""
    bare = F.regexp_replace(F.regexp_replace(url, PREFIX, ""), r"(?s)[?#].*$|\s+$", "")
    host = F.regexp_replace(F.lower(F.substring_index(bare, "/", 1)), r"\.?(?::\d*)?$", "")
    path = F.regexp_replace(F.substr(bare, F.length(F.substring_index(bare, "/", 1)) + 1), "/+$", "")
    return F.concat(host, path)


def url_keys(url: Column) -> Column:
    """Every entry that covers ``url``: its host, the domains above it, and its path prefixes."""
    address = _address(url)
    parts = F.split(address, "/")
    labels = F.split(F.get(parts, F.lit(0)), r"\.")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(parts, lambda _, i: F.array_join(F.slice(parts, F.lit(1), i + 1), "/"))
    return F.filter(F.array_distinct(F.concat(domains, paths)), lambda key: key != "")


def listed_intervals(log: DataFrame) -> DataFrame:
    """``(key, entry, since, until)`` from a log of ``(entry, listed, changed_at)``.

    An entry is active from ``since`` up to but not at ``until``, which is null
    while it stays listed.  Where an entry is both listed and unlisted at one
    moment, it counts as listed.  Rows with a null are left out.
    """
    changes = (
        log.select("entry", "listed", "changed_at").dropna()
        .groupBy(_address(F.col("entry")).alias("key"), F.col("changed_at").alias("since"))
        .agg(F.max("listed").alias("listed"), F.min("entry").alias("entry"))
    )
    until = F.lead("since").over(Window.partitionBy("key").orderBy("since"))
    return changes.withColumn("until", until).filter("listed").select("key", "entry", "since", "until")


def judge_captures(captures: DataFrame, log: DataFrame) -> DataFrame:
    """Add ``blocked`` and ``blocked_by`` to captures with ``url`` and ``fetched_at``.

    A domain entry covers its subdomains; an entry with a path covers that
    path and what lies below it on that host.  ``blocked_by`` is the longest
    active entry.  Columns of these two names are replaced.  A null URL or time is never blocked.  Every capture is
    returned once, repeated rows included.

    The list is joined to the distinct URLs first, so a host with very many
    captures meets the list once per URL.
    """
    kept = captures.drop("blocked", "blocked_by").select(F.struct("*").alias("capture"))
    url, fetched_at = F.col("capture.url"), F.col("capture.fetched_at")
    rules = (
        kept.select(url.alias("listed_url")).filter("listed_url IS NOT NULL").distinct()
        .select("listed_url", F.explode(url_keys(F.col("listed_url"))).alias("key"))
        .join(listed_intervals(log), "key")
        .groupBy("listed_url")
        .agg(F.sort_array(F.collect_list(F.struct(F.length("key").alias("length"), "entry", "since", "until")),
                          asc=False).alias("rules"))
    )

    def active(rule: Column) -> Column:
        return (rule["since"] <= fetched_at) & (rule["until"].isNull() | (fetched_at < rule["until"]))

    found = F.get(F.filter("rules", active), F.lit(0))["entry"]
    judged = kept.join(rules, url == F.col("listed_url"), "left").withColumn("found", found)
    return judged.select("capture.*", F.col("found").isNotNull().alias("blocked"), F.col("found").alias("blocked_by"))
