"""Resolve web captures that say "not modified" to the full response they refer to.

A revisit record (HTTP 304) takes the latest earlier full response of the same canonical URL if
the validators agree: equal entity tags where both have one, else equal modification times, else equal payload digests. Headers that a 304 may
update are taken from the revisit, all others from the full response.

Records are sorted by URL and time over all partitions, so the captures of one
popular URL are spread over many tasks; only the last full response of each
partition is carried on. A record without a URL or a time is never matched. Of records with equal time, full
responses come first, then the smaller id. Repeated ids are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewx.llm.storage import stored

# Headers that a 304 response may carry to update the stored ones.
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
TRACKING = "ref|utm_[a-z]+|fbclid|gclid"


def canonical_url(url: Column) -> Column:
    """Lower-case host without a mobile prefix; no scheme, fragment, tracking parameters or final slash."""
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?#]*)", 1)), r"^(?:www|m)\.", "")
    rest = F.regexp_replace(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*([^#]*)", 1),
                            rf"(?<=[?&])(?:{TRACKING})=[^&]*&?", "")
    return F.concat(host, F.regexp_replace(rest, r"[/?&]+$", ""))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Each revisit with its full response: record_id, url, at, original_id, outcome and merged headers.

    ``captures`` has record_id, url, at (timestamp), status (200 or 304), digest and headers (map with
    lower-case names). outcome is ``resolved``, ``changed`` (validators differ) or
    ``missing`` (no earlier full response); only resolved revisits get an original and merged headers.
    """
    state = F.struct("record_id", "at", "digest", "headers")
    rows = captures.select("record_id", "url", "at", "status", "digest", "headers").withColumn("page", canonical_url(F.col("url")))
    partitions = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(rows.repartitionByRange(partitions, "page", "at", "status", "record_id")
                    .withColumn("part", F.spark_partition_id()), "captures")
    full = (F.col("status") == 200) & F.col("page").isNotNull() & F.col("at").isNotNull()
    # Within a partition: the last full response so far.
    so_far = Window.partitionBy("part", "page").orderBy("at", F.col("status"), "record_id")
    rows = placed.withColumn("near", F.last(F.when(full, state), ignorenulls=True).over(so_far)).filter("status = 304")
    # Across partitions: one row for each page and partition that holds it.
    ends = placed.filter(full).groupBy("page", "part").agg(F.max_by(state, F.struct("at", "record_id")).alias("end"))
    spots = placed.select("page", "part").distinct().join(ends, ["page", "part"], "left")
    earlier = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = spots.select("page", "part", F.last("end", ignorenulls=True).over(earlier).alias("far")).filter("far IS NOT NULL")
    rows = rows.join(carried, ["page", "part"], "left").withColumn("original", F.coalesce("near", "far"))

    def agree(name: str) -> Column:
        return F.col("headers")[name] == F.col("original.headers")[name]

    same = F.coalesce(agree("etag"), agree("last-modified"), F.col("digest") == F.col("original.digest"), F.lit(False))
    outcome = F.when(F.col("original").isNull() | F.col("at").isNull(), "missing").when(same, "resolved").otherwise("changed")
    updates = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, _: k.isin(*UPDATED_HEADERS))
    kept = F.map_filter("original.headers", lambda k, _: ~F.array_contains(F.map_keys("updates"), k))
    return (rows.withColumn("outcome", outcome).withColumn("updates", updates)
            .select("record_id", "url", "at", F.when(F.col("outcome") == "resolved", F.col("original.record_id")).alias("original_id"),
                    "outcome", F.when(F.col("outcome") == "resolved", F.map_concat(kept, "updates")).alias("headers")))
