"""Filtering web captures by dated URL lists.

Lists change: a domain is blocked on one day, released or allowed on another.
Each dated entry is valid until the next one for its domain. A capture is
judged by the entries that were active when it was fetched, not by today's
list. Among the active entries for the host and its parent domains the most
specific decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, ALLOW, RELEASE = "block", "allow", "release"
_HOST = r"(?i)\A\s*+(?:[a-z][a-z0-9+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:@\s]++)"


def url_host(url: Column) -> Column:
    """Host of a URL in lower case, without a port, login or closing dot; null if there is none."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, _HOST, 1)), r"\.++\z", "")
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(domain, action, valid_from, valid_to)`` from dated entries ``(domain, action, listed_at)``.

    An entry ends when the next one for its domain begins; the last stays
    open (null). ``release`` ends the entry before it and has no interval of
    its own. Of entries for one domain and moment, ``block`` counts before
    ``allow`` before ``release``. Entries with a null are left out.
    """
    known = entries.select(F.lower(F.trim("domain")).alias("domain"), "action", "listed_at").where(
        F.col("domain").isNotNull() & F.col("listed_at").isNotNull() & F.col("action").isin(BLOCK, ALLOW, RELEASE))
    rank = F.when(F.col("action") == BLOCK, 0).when(F.col("action") == ALLOW, 1).otherwise(2)
    dated = known.groupBy("domain", "listed_at").agg(F.min_by("action", rank).alias("action"))
    after = F.lead("listed_at").over(Window.partitionBy("domain").orderBy("listed_at"))
    return dated.select("domain", "action", F.col("listed_at").alias("valid_from"), after.alias("valid_to")).where(F.col("action") != RELEASE)


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """Judge every capture by the list as it stood at fetch time, one row per row of ``captures``.

    Returns ``(page_id, host, blocked, matched_domain, valid_from)``; the last
    two name the deciding entry, if any. Captures without a host or a fetch
    time match no entry and are not blocked. Entries are matched to the
    different hosts first, so a host with most of the captures costs one
    match; its captures then only look up that result.
    """
    rows = captures.select(F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), F.col(time_col).alias("_at"))
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    hosts = rows.where("host is not null").select("host").distinct().select("host", F.posexplode(parents).alias("_far", "domain"))
    entry = F.struct("_far", "domain", "action", "valid_from", "valid_to")
    listed = hosts.join(validity_intervals(entries), "domain").groupBy("host").agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    active = F.get(F.filter("_entries", lambda e: (e["valid_from"] <= F.col("_at")) & (e["valid_to"].isNull() | (F.col("_at") < e["valid_to"]))), F.lit(0))
    judged = rows.join(listed, "host", "left").select("page_id", "host", active.alias("_entry"))
    return judged.select("page_id", "host", F.coalesce(F.col("_entry.action") == BLOCK, F.lit(False)).alias("blocked"),
                         F.col("_entry.domain").alias("matched_domain"), F.col("_entry.valid_from").alias("valid_from"))
