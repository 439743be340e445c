"""Check captured URLs against dated block lists, as they stood at fetch time.

A list changes over time: hosts and domains are added and removed.  Changes
become validity intervals, and an as-of join finds for each capture the last
interval that began before it was fetched.  A capture matches an entry for its
host or for any domain above it.

A third of all captures may come from one host, and one entry may change
often.  The join therefore scans captures and intervals together in slices of
time, and carries the last interval from slice to slice.

Captures without a URL, host or fetch time match nothing.  Changes without a
list, entry or time are ignored, as are removals of entries that are not
listed.  An entry counts from the moment it is added until just before it is
removed.  If both happen at once, the entry is not listed.  Repeated changes
make no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from tidemirror.operators.ordered import ordered_scan, time_bucket


def url_host(url: Column) -> Column:
    """Lower-case host of an absolute URL without port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+?)\.?(?:[:/?#]|\s*$)", 1)
    return F.when(host != "", host)


def host_and_parents(host: Column) -> Column:
    """The host itself and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn changes (``list``, ``entry``, ``at``, ``added``) into ``since`` and ``until`` per entry.

    ``until`` is null for entries that are still listed.
    """
    clean = (changes.select("list", F.lower("entry").alias("entry"), "at", "added")
             .where("list IS NOT NULL AND entry IS NOT NULL AND at IS NOT NULL AND added IS NOT NULL")
             .groupBy("list", "entry", "at").agg(F.min("added").alias("added")))
    following = Window.partitionBy("list", "entry").orderBy("at")
    return (clean.withColumn("until", F.lead("at").over(following)).where("added")
            .select("list", "entry", F.col("at").alias("since"), "until"))


def match_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """One row per capture with the entries that were active when it was fetched.

    Columns: the id, the URL, the fetch time, ``listed`` and ``matches``, an
    array of (``list``, ``entry``, ``since``).
    """
    rows = captures.select(captures[id_col].alias("id"), captures[url_col].alias("url"),
                           captures[time_col].alias("at"))
    intervals = validity_intervals(changes)
    keys = (rows.select("url", "at").distinct()
            .select("url", "at", F.explode(host_and_parents(url_host(F.col("url")))).alias("entry"))
            .where("at IS NOT NULL"))
    asked = keys.join(intervals.select("list", "entry").distinct(), "entry")
    # Intervals sort before captures of the same moment.
    events = (intervals.select("list", "entry", F.col("since").alias("at"), F.lit(0).alias("kind"),
                               F.lit(None).cast("string").alias("url"), F.struct("since", "until").alias("interval"))
              .unionByName(asked.select("list", "entry", "at", F.lit(1).alias("kind"), "url",
                                        F.lit(None).cast("struct<since:timestamp,until:timestamp>").alias("interval"))))
    scanned = ordered_scan(events, ["list", "entry"], ["at", "kind"], time_bucket("at", 86_400),
                           max_before=[("interval", "last", True)])
    active = (scanned.where("kind = 1 AND last IS NOT NULL AND (last.until IS NULL OR at < last.until)")
              .groupBy("url", "at")
              .agg(F.sort_array(F.collect_set(F.struct("list", "entry", "last.since"))).alias("matches")))
    return (rows.join(active, ["url", "at"], "left")
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("at").alias(time_col),
                    F.col("matches").isNotNull().alias("listed"),
                    F.coalesce("matches", F.array().cast("array<struct<list:string,entry:string,since:timestamp>>"))
                    .alias("matches")))
