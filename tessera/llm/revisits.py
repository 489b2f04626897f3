"""Not-modified captures of a web archive, completed from the response that they refer to.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
Its content is that of the latest earlier full response for the same page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Captures from which a page's are ordered in slices of like size, and how many slices.
HOT_PAGE, SLICES = 50_000, 256
#: Query parameters that don't change what is shown.
TRACKING = r"^(utm_[a-z]+|fbclid|gclid|ref)(=|$)"
#: Headers that describe one transfer or the stored body, which a 304 response must not change.
NOT_MERGED = ["connection", "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
              "content-length", "content-encoding", "content-range", "content-type"]


def canonical_url(url: Column) -> Column:
    """The url without fragment, default port and tracking parameters, the rest of the query sorted, scheme and host in lower case."""
    plain = F.regexp_replace(F.trim(url), r"#.*$", "")
    site = F.regexp_replace(F.lower(F.regexp_extract(plain, r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?]*)", 1)), r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    rest = F.regexp_replace(plain, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/?]*", "")
    path = F.regexp_extract(rest, r"^([^?]*)", 1)
    query = F.array_join(F.array_sort(F.filter(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"), lambda p: (p != "") & ~p.rlike(TRACKING))), "&")
    return F.concat(site, F.when((path == "") & (site != ""), "/").otherwise(path), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def _headers(headers: Column) -> Column:
    """Header names in lower case; of equal names the last counts."""
    entries = F.transform(F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>"))),
                          lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    return F.map_from_entries(F.filter(entries, lambda e, i: ~F.exists(
        F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"])))


def _same(name: str) -> Column:
    """Whether a validator agrees, or null unless both sides have it. Weak and strong tags of one text agree."""
    plain = lambda side: F.regexp_replace(F.element_at(F.col(side), name), r"^\s*(W/)?", "")
    return plain("headers") == plain("stored_headers")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Complete every not-modified capture; other rows stay as they are.

    Captures have ``record_id``, ``url``, ``time`` (timestamp), ``status``,
    ``headers`` (map) and ``body``.  Status 304 marks a revisit, 200 a full
    response.  Returned are ``record_id``, ``page`` (the canonical url), ``time``,
    ``status``, ``headers``, ``body``, ``response_id`` and ``state``:

    * ``full``: no revisit, as captured;
    * ``resolved``: validators agree; status and body are the response's, and the
      revisit's headers replace the stored ones where a 304 response may do so;
    * ``changed``: ETag, or else Last-Modified, differs from the latest earlier response's;
    * ``unverified``: the two have no validator in common;
    * ``missing``: there is no earlier full response, or the url or time is null.

    The last three keep status 304 and no body.  Of responses at the same instant
    the greatest ``record_id`` counts, and if these are equal too, that of the
    greatest hash.  Every row in gives one out, so repeated captures stay repeated.
    No captures give none.  Other columns are left out.
    """
    rows = captures.select("record_id", canonical_url(F.col("url")).alias("page"), "time", "status", _headers(F.col("headers")).alias("headers"), "body")
    placed = rows.where("page IS NOT NULL AND time IS NOT NULL AND status IN (200, 304)").select(
        "page", "record_id", "status", F.unix_micros("time").alias("at"))
    borders = placed.groupBy("page").agg(F.count("*").alias("captures"), F.percentile_approx(
        "at", [i / SLICES for i in range(1, SLICES)]).alias("borders")).where(F.col("captures") > HOT_PAGE).select("page", "borders")
    placed = placed.join(borders, "page", "left").withColumn(
        "slice", F.coalesce(F.size(F.filter("borders", lambda b: b < F.col("at"))), F.lit(0))).drop("borders")
    full = F.when(F.col("status") == 200, F.struct("at", "record_id"))
    earlier = Window.partitionBy("page", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("page", "slice").agg(F.max(full).alias("latest")).select("page", "slice", F.max("latest").over(
        Window.partitionBy("page").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    referred = (placed.withColumn("within", F.max(full).over(earlier)).where("status = 304").join(before, ["page", "slice"])
                .select("page", "record_id", "at", F.coalesce("within", "before").alias("response")).distinct()
                .select("page", "record_id", "at", F.col("response.record_id").alias("response_id"), F.col("response.at").alias("response_at")))
    stored = (rows.where("status = 200").groupBy("page", F.col("record_id").alias("response_id"), F.unix_micros("time").alias("response_at"))
              .agg(F.max_by(F.struct("headers", "body"), F.xxhash64("body", F.map_entries("headers"))).alias("stored"))
              .select("page", "response_id", "response_at", F.col("stored.headers").alias("stored_headers"), F.col("stored.body").alias("stored_body")))
    revisits = (rows.where("status = 304").drop("body").withColumn("at", F.unix_micros("time")).join(referred, ["page", "record_id", "at"], "left")
                .join(stored, ["page", "response_id", "response_at"], "left"))
    agrees = F.coalesce(_same("etag"), _same("last-modified"))
    state = F.when(F.col("response_id").isNull(), "missing").when(agrees, "resolved").when(~agrees, "changed").otherwise("unverified")
    merged = F.map_filter("headers", lambda k, _: ~k.isin(NOT_MERGED))
    kept = F.map_filter("stored_headers", lambda k, _: ~F.map_contains_key(F.map_filter("headers", lambda k, _: ~k.isin(NOT_MERGED)), k))
    resolved = F.col("state") == "resolved"
    done = revisits.withColumn("state", state).select(
        "record_id", "page", "time", F.when(resolved, 200).otherwise(F.col("status")).alias("status"),
        F.when(resolved, F.map_concat(kept, merged)).otherwise(F.col("headers")).alias("headers"),
        F.when(resolved, F.col("stored_body")).alias("body"), "response_id", "state")
    others = rows.where("status IS NULL OR status <> 304").select("*", F.lit(None).cast(captures.schema["record_id"].dataType).alias("response_id"), F.lit("full").alias("state"))
    return others.unionByName(done)
