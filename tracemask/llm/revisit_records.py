"""Web archive revisits: give each "not modified" record the page it stands for.

A revisit says that a page had not changed since an earlier capture. It belongs to
the latest earlier full response of the same canonical URL, if the validators of
both agree. The resolved record has that response's body, and its headers updated by
those that a "not modified" answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe one message or its body; a "not modified" answer never changes the stored ones.
KEPT_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type",
                "keep-alive", "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade"]
# Query parameters that only track where a visitor came from.
TRACKING = "^(utm_[a-z]+|gclid|fbclid)="


def canonical_url(url: Column) -> Column:
    """One spelling for the addresses of a page: no scheme, default port,
    fragment, tracking parameters or last slash; host in lower case; parameters
    in order. Null stays null."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(plain, "^(?:[A-Za-z][A-Za-z0-9+.-]*://)?([^/?]*)", 1)), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(plain, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?]*([^?]*)", 1), "/+$", "")
    asked = F.filter(F.split(F.regexp_extract(plain, r"\?(.*)$", 1), "&"), lambda x: (x != "") & ~x.rlike(TRACKING))
    return F.concat(host, path, F.when(F.size(asked) > 0, F.concat(F.lit("?"), F.array_join(F.sort_array(asked), "&"))).otherwise(""))


def _tag(headers: Column) -> Column:
    """An entity tag without its mark for weak validators."""
    return F.regexp_replace(F.element_at(headers, "etag"), "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Every revisit of ``records`` with its source, outcome, headers and body.

    ``records`` has ``record_id, kind`` (``response`` or ``revisit``), ``url,
    captured_at, status, headers`` (a map with names in lower case) and ``body``.
    Only responses with status 200 are full. ``outcome`` is ``resolved``, ``no
    source`` or ``changed`` (entity tags differ, or without two tags the
    modification times); only resolved revisits have a body and merged headers.
    A revisit without any validator counts as unchanged.

    Records of the same instant are ordered by id, so a response counts as earlier
    than a revisit only if its id is smaller. Revisits without URL or time have no
    source. Other columns are not read; repeated revisits stay repeated, and
    repeated responses count once. An empty table gives no rows.

    Each URL's history is cut into days that are searched apart; only the latest
    response of each day is carried on, so a busy URL spreads over many tasks.
    """
    url, day = canonical_url(F.col("url")), F.to_date("captured_at")
    moment = F.struct("captured_at", "record_id")
    is_full = (F.col("kind") == "response") & (F.col("status") == 200) & F.col("captured_at").isNotNull()
    events = records.select("record_id", "kind", url.alias("page"), day.alias("day"), moment.alias("moment"), F.when(is_full, moment).alias("full"))
    within = Window.partitionBy("page", "day").orderBy("moment").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("page").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.where("page is not null and day is not null").groupBy("page", "day").agg(F.max("full").alias("latest"))
    carried = days.select("page", "day", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
    found = (events.where("page is not null and day is not null").withColumn("same_day", F.last("full", ignorenulls=True).over(within))
             .where("kind = 'revisit'").join(carried, ["page", "day"])
             .select("record_id", F.coalesce("same_day", "carried")["record_id"].alias("source_id")).distinct())

    revisits = records.where("kind = 'revisit'").select("record_id", url.alias("page"), "captured_at", F.col("headers").alias("new"))
    sources = records.where(is_full).select(
        F.col("record_id").alias("source_id"), F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("old"), "body").dropDuplicates(["source_id"])
    both = revisits.join(found, "record_id", "left").join(sources, "source_id", "left")
    new = F.coalesce("new", F.create_map().cast("map<string,string>"))
    tags, times = (_tag(new), _tag(F.col("old"))), (F.element_at(new, "last-modified"), F.element_at("old", "last-modified"))
    same = F.coalesce(tags[0] == tags[1], times[0] == times[1], F.lit(True))
    outcome = F.when(F.col("source_id").isNull(), "no source").when(same, "resolved").otherwise("changed")
    updates = F.map_filter(new, lambda name, _: ~name.isin(KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.array_contains(F.map_keys(updates), name)), updates)
    return both.withColumn("outcome", outcome).select(
        "record_id", "page", "captured_at", "source_id", "outcome",
        F.when(F.col("outcome") == "resolved", merged).alias("headers"), F.when(F.col("outcome") == "resolved", F.col("body")).alias("body"))
