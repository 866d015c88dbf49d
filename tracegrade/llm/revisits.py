"""Resolve a crawl's "not modified" revisits to the body and headers that a cache would have served (RFC 9111)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    inline,
    lit,
    lower,
    md5,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tracegrade.llm.documents import deduplicate_by_id
from tracegrade.llm.joins import salted_join, stored
from tracegrade.llm.urls import canonicalize_url
from tracegrade.llm.warc import get_header
from tracegrade.operators.ordering import with_running_totals

# Hop-by-hop headers are never cached. Body headers describe the stored payload, so a 304 must not update them.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "upgrade",
)
BODY_HEADERS = (
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "trailer",
    "transfer-encoding",
)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve the not-modified revisits in ``captures``, which has the output schema of :func:`warc.parse_records`.

    Each revisit is joined to the latest strictly earlier response with status 200 and the same canonical URL, breaking
    timestamp ties by the greatest record id. Its ``outcome`` is ``resolved``, ``validator_mismatch``,
    ``no_earlier_response``, or ``unplaceable`` if it lacks a usable URL or date. Only resolved revisits get merged
    ``headers`` and the ``payload``, with no size limit. ``validator`` names the header used for validation, if any.

    Returns one row per input revisit, including duplicates and rows without a record id. Null headers are treated as
    empty. Responses with a null payload and extra columns are ignored. Empty input produces an empty result.
    """
    warc_type = col("warc_type")
    status = col("status")
    is_response = (
        (warc_type == "response") & (status == 200) & col("payload").isNotNull()
    )
    is_revisit = (warc_type.isin("revisit", "response") & (status == 304)) | (
        (warc_type == "revisit")
        & col("profile").contains("/revisit/server-not-modified")
    )
    records = captures.select(
        when(is_response, 1).when(is_revisit, 0).alias("full"),
        canonicalize_url(col("url")).alias("canonical_url"),
        "captured_at",
        "record_id",
        "url",
        coalesce("headers", array()).alias("headers"),
        when(is_response, col("payload")).alias("payload"),
    )
    # Payloads are dropped from the timeline and joined back later on this key.
    records = records.withColumn(
        "capture", unhex(md5(concat_ws(" ", "record_id", "url", xxhash64("payload"))))
    )
    timeline = stored(records.drop("payload"), "timeline").filter("full IS NOT NULL")
    revisits = stored(_validate_revisits(_with_latest_response(timeline)), "revisits")

    # Filter inside a generator to stop the optimizer from duplicating the upstream computation.
    payload_array = when(col("full") == 1, array(struct("capture", "payload")))
    payloads = deduplicate_by_id(
        records.select(inline(payload_array)),
        "capture",
        "capture",
        ids=timeline.filter("full = 1"),
    )
    payloads = payloads.withColumnRenamed("capture", "response")
    return salted_join(
        revisits, payloads, "response", spread_by="capture", how="left"
    ).drop("response", "capture")


def _with_latest_response(timeline: DataFrame) -> DataFrame:
    """Return each revisit with its latest earlier ``response``, or null, using a skew-resistant as-of join.

    A running count of responses, ordered by URL and time, is the join key between a revisit and the preceding response.
    The count is computed over range partitions, so a single URL's history can span many tasks.
    """
    order_cols = [
        "canonical_url",
        "captured_at",
        "full",
        "record_id",
        "capture",
        "headers",
    ]
    running_counts = with_running_totals(timeline, [], order_cols, ["full"])
    numbered = stored(
        running_counts.withColumn("number", col("full_before") + col("full")),
        "numbered-captures",
    )
    response = struct(
        "capture", "canonical_url", "record_id", "captured_at", "headers"
    ).alias("response")
    responses = numbered.filter("full = 1 AND captured_at IS NOT NULL").select(
        "number", response
    )
    joined = salted_join(
        numbered.filter("full = 0"),
        responses,
        "number",
        spread_by="capture",
        how="left",
    )
    same_url = col("response.canonical_url") == col("canonical_url")
    return joined.withColumn("response", when(same_url, col("response")))


def _validate_revisits(revisits: DataFrame) -> DataFrame:
    """Compute the outcomes and merge the headers. ``response`` becomes the payload join key, or null if unresolved."""
    validator, is_valid = _compare_validators(col("headers"), col("response.headers"))
    outcome = (
        when(col("canonical_url").isNull() | col("captured_at").isNull(), "unplaceable")
        .when(col("response").isNull(), "no_earlier_response")
        .when(is_valid, "resolved")
        .otherwise("validator_mismatch")
    )
    is_resolved = col("outcome") == "resolved"
    return revisits.withColumn("outcome", outcome).select(
        *("capture", "record_id", "url", "canonical_url", "captured_at", "outcome"),
        when(col("response").isNotNull(), validator).alias("validator"),
        col("response.record_id").alias("response_id"),
        col("response.captured_at").alias("response_at"),
        when(
            is_resolved, _merge_headers(col("headers"), col("response.headers"))
        ).alias("headers"),
        when(is_resolved, col("response.capture")).alias("response"),
    )


def _compare_validators(revisit: Column, cached: Column) -> tuple[Column, Column]:
    """Return the name of the 304's validator header and whether it matches the cached response.

    A strong ETag matches only the same strong ETag; a weak one matches the same tag, weak or strong. A 304 without a
    validator is treated as a match.
    """
    etag = get_header(revisit, "etag")
    cached_etag = get_header(cached, "etag")
    date = get_header(revisit, "last-modified")
    validator = when(etag.isNotNull(), "etag").when(date.isNotNull(), "last-modified")
    etag_matches = (etag == cached_etag) | (etag == concat(lit("W/"), cached_etag))
    date_matches = date == get_header(cached, "last-modified")
    return validator, when(etag.isNotNull(), etag_matches).when(
        date.isNotNull(), date_matches
    ).otherwise(True)


def _merge_headers(revisit: Column, cached: Column) -> Column:
    """Return the cached headers that the 304 does not override, in order, followed by its permitted updates."""
    updates = F.filter(
        _drop_hop_by_hop_headers(revisit),
        lambda header: ~header["name"].isin(*BODY_HEADERS),
    )
    return concat(
        _drop_headers(_drop_hop_by_hop_headers(cached), updates["name"]), updates
    )


def _drop_hop_by_hop_headers(headers: Column) -> Column:
    """Drop the hop-by-hop headers, including any listed in ``Connection``."""
    options = array_join(
        F.filter(headers, lambda header: header["name"] == "connection")["value"], ","
    )
    return _drop_headers(
        headers,
        concat(split(lower(options), r"\s*+,\s*+"), lit(list(HOP_BY_HOP_HEADERS))),
    )


def _drop_headers(headers: Column, names: Column) -> Column:
    # Bind the names to a lambda variable so that they are evaluated once per row, not once per header.
    return transform(
        array(names),
        lambda excluded: F.filter(
            headers, lambda header: ~array_contains(excluded, header["name"])
        ),
    )[0]
