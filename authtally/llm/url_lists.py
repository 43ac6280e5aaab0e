"""Captured URLs checked against block lists as they stood when each page was fetched.

A list changes over time: hosts are added and removed on dated days. Each stretch between an
addition and the next removal becomes a validity interval, and a capture is blocked by the
intervals of its host, or of a domain above it, that hold at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Host of an absolute URL, without user, port and a closing dot.
HOST = r"regexp_extract(lower(trim(url)), '^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+?)[.]?(?:[:/?#]|$)', 1)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list_name, domain, valid_from, valid_to) from dated entries (list_name, domain, dated, listed).

    An entry holds from its date until the next one for the same list and domain; `valid_to` is null
    while it stands. Repeated entries change nothing; of several with the same date, a removal wins.
    Entries without list, domain or date are left out.
    """
    days = entries.filter("list_name is not null and domain is not null and dated is not null").groupBy("list_name", F.expr("trim(both '.' from lower(trim(domain)))").alias("domain"), "dated").agg(F.expr("every(coalesce(listed, false))").alias("listed"))
    return days.selectExpr("*", "lead(dated) over (partition by list_name, domain order by dated) as valid_to").filter("listed").selectExpr("list_name", "domain", "dated as valid_from", "valid_to")


def listed_at_fetch(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per capture (page_id, url, fetched_at), with its host and the lists that block it.

    `lists` is sorted; a capture without a URL, host or fetch time is on none. Lists are looked up once
    for each distinct host, so the pages of a busy host meet one short row of intervals each and the
    join can split that host's pages over many tasks.
    """
    captures = captures.selectExpr("page_id", "url", "fetched_at", f"nullif({HOST}, '') as host")
    hosts = captures.select("host").filter("host is not null").distinct()
    above = hosts.selectExpr("host", "split(host, '[.]') as part").selectExpr("host", "explode(transform(sequence(1, size(part)), n -> array_join(slice(part, n, size(part)), '.'))) as domain")
    intervals = above.join(validity_intervals(entries), "domain").groupBy("host").agg(F.expr("collect_list(struct(list_name, valid_from, valid_to)) as intervals"))
    active = "filter(intervals, i -> i.valid_from <= fetched_at and (i.valid_to is null or fetched_at < i.valid_to))"
    found = captures.join(intervals, "host", "left").withColumn("lists", F.expr(f"coalesce(array_sort(array_distinct(transform({active}, i -> i.list_name))), array())"))
    return found.selectExpr("page_id", "url", "host", "fetched_at", "lists", "size(lists) > 0 as blocked")
