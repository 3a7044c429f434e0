"""Resolve not-modified captures of a web archive to the page they stand for.

A crawler that is told "304 Not Modified" stores a revisit record: headers, no page. The
page is that of the latest earlier full response for the same canonical URL. This job
finds it by an as-of join, checks that the validators agree, and merges the headers that
a 304 response may update.

A URL can have a large share of all captures, so its history is cut into hours.
Within a slot a running value finds the last response; a slot without an earlier one
takes it from the latest slot before that has one, from a table of one row per URL and
slot. Only record ids and validators take part in this; headers join at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe a stored page's bytes or one connection; a 304 cannot change them.
FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type",
                 "keep-alive", "trailer", "transfer-encoding", "upgrade"]
# Query parameters that name a visitor's way to a page, not the page.
TRACKING = r"(utm_[a-z]+|fbclid|gclid|sessionid|phpsessid|jsessionid)="


def canonical_url(url: Column) -> Column:
    """The URL without scheme, "www.", default port, fragment, tracking parameters and
    closing slash; host in lower case, parameters in order. Null if it has no host."""
    part = lambda k: F.regexp_extract(F.trim(url), r"^(?i:https?)://(?:[^/?#@]*@)?([^/?#:]+)(:\d*)?([^?#]*)(?:\?([^#]*))?", k)
    host = F.regexp_replace(F.lower(part(1)), r"^www\d*\.", "")
    port = F.when(part(2).isin(":80", ":443", ":"), "").otherwise(part(2))
    query = F.array_join(F.array_sort(F.filter(F.split(part(4), "&"), lambda p: (p != "") & ~F.lower(p).rlike("^" + TRACKING))), "&")
    return F.when(host != "", F.concat(host, port, F.regexp_replace(part(3), "/+$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, without regard to its name's case."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def entity_tag(headers: Column) -> Column:
    """The ETag without its mark for weak ones, as not-modified checks compare them."""
    return F.regexp_replace(F.trim(header(headers, "etag")), "^W/", "")


def merged_headers(stored: Column, fresh: Column) -> Column:
    """The stored headers, those that the 304 response may update replaced by its own."""
    fresh = F.filter(F.coalesce(fresh, F.array().cast("array<struct<name:string,value:string>>")), lambda h: ~F.lower(h["name"]).isin(FIXED_HEADERS))
    names = F.transform(fresh, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False))), fresh)


def resolve_revisits(captures: DataFrame, slot: str = "hour") -> DataFrame:
    """One row for each revisit record: record_id, url, captured_at, response_id,
    response_at, outcome, headers.

    `captures` has record_id, record_type ('response' or 'revisit'), url, captured_at,
    status, payload_digest and headers (an array of name and value). Full responses have
    status 200. outcome is 'resolved'; 'changed' if an ETag, Last-Modified or payload
    digest that both records give differs, which leaves headers null; or 'no_response'
    if no earlier full response exists or url or time is missing. Of responses captured
    at once the greatest record_id counts as the latest. A record listed twice gives two rows.
    """
    kind = F.when(F.col("record_type") == "revisit", 0).when((F.col("record_type") == "response") & (F.col("status") == 200), 1)
    events = captures.select(
        "record_id", "url", "captured_at", kind.alias("is_response"), canonical_url(F.col("url")).alias("page"),
        F.date_trunc(slot, "captured_at").alias("slot"),
        F.struct("captured_at", "record_id", entity_tag(F.col("headers")).alias("etag"),
                 header(F.col("headers"), "last-modified").alias("modified"), "payload_digest").alias("seen"))
    known = events.where("is_response is not null and page is not null and captured_at is not null")
    # Revisits sort before responses of the same moment, which are not earlier.
    inside = Window.partitionBy("page", "slot").orderBy("captured_at", "is_response", "record_id")
    last = known.withColumn("answer", F.last(F.when(F.col("is_response") == 1, F.col("seen")), True).over(
        inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))).where("is_response = 0")
    slots = known.groupBy("page", "slot").agg(F.max(F.when(F.col("is_response") == 1, F.col("seen"))).alias("latest"))
    before = slots.withColumn("carried", F.last("latest", True).over(
        Window.partitionBy("page").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1))).where("carried is not null").drop("latest")
    found = last.join(before, ["page", "slot"], "left").withColumn("answer", F.coalesce("answer", "carried"))
    lost = events.where("is_response = 0 and (page is null or captured_at is null)").withColumn("answer", F.lit(None).cast(found.schema["answer"].dataType))
    found = found.select("record_id", "url", "captured_at", "seen", "answer").unionByName(lost.select("record_id", "url", "captured_at", "seen", "answer"))

    same = lambda name: F.coalesce(F.col(f"seen.{name}") == F.col(f"answer.{name}"), F.lit(True))
    outcome = F.when(F.col("answer").isNull(), "no_response").when(same("etag") & same("modified") & same("payload_digest"), "resolved").otherwise("changed")
    found = found.select("record_id", "url", "captured_at", F.col("answer.record_id").alias("response_id"),
                         F.col("answer.captured_at").alias("response_at"), outcome.alias("outcome"))
    headers = captures.groupBy("record_id", "record_type").agg(F.first("headers", True).alias("headers"))
    fresh = headers.where("record_type = 'revisit'").select("record_id", F.col("headers").alias("fresh"))
    stored = headers.where("record_type = 'response'").select(F.col("record_id").alias("response_id"), F.col("headers").alias("stored"))
    return found.join(fresh, "record_id", "left").join(stored, "response_id", "left").select(
        "record_id", "url", "captured_at", "response_id", "response_at", "outcome",
        F.when(F.col("outcome") == "resolved", merged_headers(F.col("stored"), F.col("fresh"))).alias("headers"))
