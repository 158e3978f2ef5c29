"""Resolve "not modified" revisit records in a web archive to their original responses.

When a server returns 304, a crawler stores a revisit record without a body (ISO 28500). Its content is that of the
latest earlier full response for the same URL, provided that the validators match. The headers that a 304 may update
are taken from the revisit (RFC 9111, sections 3.2 and 4.3.4).

The as-of join uses only a few bytes per response and is range-partitioned by URL and time, so a hot URL with a third
of all records is spread across many tasks. Payloads are shuffled once, after the matches are known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.documents import let
from riskloom.operators.ordering import SLICE_COL, with_range_slices
from riskloom.operators.spread import (
    N_ROWS,
    SALT,
    compute_salt_counts,
    salt_join_inputs,
)
from riskloom.workspace import checkpoint

# Headers that a 304 response may update. All others describe the stored body or a single connection.
UPDATED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Status codes of responses that contain a complete representation.
FULL_RESPONSE_STATUSES = (200, 203)
# Tracking query parameters, which do not affect the content.
TRACKING_PARAMETER_PATTERN = r"^(?i)(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Hex codes of the unreserved characters, which are safe to decode: letters, digits and "-._~" (RFC 3986, section 2.3).
UNRESERVED_HEX_PATTERN = r"^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)$"

_BLANK_LINE = "\r\n\r\n"


def parse_records(raw_df: DataFrame, column: str = "record") -> DataFrame:
    """Parse uncompressed WARC records, one binary record per row, into the input columns of ``resolve_revisits``.

    ``headers`` holds the HTTP headers in their original order, with lowercase names. Missing fields are null.
    """
    record = F.col(column).cast("binary")
    rows = raw_df.select(
        record.alias("bytes"),
        F.substring_index(record.cast("string"), _BLANK_LINE, 2).alias("heads"),
    )
    warc, http = (
        F.split_part("heads", F.lit(_BLANK_LINE), F.lit(part)) for part in (1, 2)
    )
    rows = rows.select("bytes", warc.alias("warc"), http.alias("http"))

    def get_warc_field(name: str) -> Column:
        return F.trim(
            F.regexp_substr("warc", F.lit(rf"(?i)\n{name}:[^\r\n]*")).substr(
                len(name) + 3, 1 << 30
            )
        )

    http_header_size = F.octet_length("http") + len(_BLANK_LINE)
    payload_start = F.octet_length("warc") + len(_BLANK_LINE) + http_header_size + 1
    header_lines = F.regexp_extract_all(
        F.regexp_replace("http", r"\r\n[ \t]+", " "),
        F.lit(r"\n([^:\r\n]+:[^\r\n]*)"),
        1,
    )
    return rows.select(
        get_warc_field("WARC-Record-ID").alias("record_id"),
        F.lower(get_warc_field("WARC-Type")).alias("warc_type"),
        get_warc_field("WARC-Target-URI").alias("url"),
        get_warc_field("WARC-Date").try_cast("timestamp").alias("date"),
        get_warc_field("WARC-Profile").alias("profile"),
        get_warc_field("WARC-Payload-Digest").alias("payload_digest"),
        get_warc_field("WARC-Truncated").isNotNull().alias("truncated"),
        F.regexp_extract("http", r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("status"),
        F.transform(header_lines, _parse_header).alias("headers"),
        F.substring(
            "bytes",
            payload_start,
            get_warc_field("Content-Length").try_cast("int") - http_header_size,
        ).alias("payload"),
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical URL used to group captures, or null for anything but an HTTP(S) URL.

    Removes the scheme and its default port, user info, ``www.``, the fragment, dot segments and tracking parameters.
    Lowercases the host and sorts the remaining parameters. Percent-encoded unreserved characters are decoded, and all
    other escapes are uppercased.
    """

    def canonicalize(text: Column) -> Column:
        authority = F.lower(
            F.regexp_extract(text, r"^(?i)https?://(?:[^/?#]*@)?(?:www\.)?([^/?#]+)", 1)
        )
        default_port = F.when(text.rlike("^(?i)https:"), r"\.?(:(443)?)?$").otherwise(
            r"\.?(:(80)?)?$"
        )
        host = F.nullif(F.regexp_replace(authority, default_port, F.lit("")), F.lit(""))
        path = F.regexp_replace(
            F.regexp_extract(text, r"^[^/]*//[^/?#]*/([^?#]*)", 1),
            r"(^|/)\.\.?$",
            "$0/",
        )
        segments = F.aggregate(
            F.split(path, "/"), F.array().cast("array<string>"), _resolve_path_segment
        )
        params = F.split(F.regexp_extract(text, r"^[^?#]*\?([^#]*)", 1), "&")
        content_params = F.sort_array(
            F.filter(
                params,
                lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
            )
        )
        query = F.regexp_replace(F.array_join(content_params, "&"), "^(?=.)", "?")
        return F.concat(host, F.lit("/"), F.array_join(segments, "/"), query)

    return let(_normalize_percent_encoding(F.btrim(url, F.lit(" <>"))), canonicalize)


def resolve_revisits(records: DataFrame, require_validator: bool = True) -> DataFrame:
    """Return one row per not-modified revisit, with its ``outcome`` and, if ``resolved``, the restored response.

    The other outcomes are ``unplaced`` (null or invalid URL or date), ``no_earlier_response``,
    ``validator_mismatch`` and ``unverified`` (the two records share no validator and ``require_validator`` is set).
    These rows have a null ``status``, ``headers`` and ``payload``. There is no fallback from the latest response to an
    older one.

    Only complete responses strictly before the revisit are considered; an empty payload is complete and a null one is
    not. Timestamp ties are broken by the greatest record id. Responses are deduplicated, but duplicate revisits each
    produce a row. Extra columns are ignored, and empty input returns no rows.
    """
    is_full_response = (
        (F.col("warc_type") == "response")
        & F.col("status").isin(*FULL_RESPONSE_STATUSES)
        & ~F.col("truncated").eqNullSafe(True)
        & F.col("payload").isNotNull()
    )
    is_revisit = (F.col("warc_type") == "revisit") & F.col("profile").endswith(
        "/server-not-modified"
    )
    content_hash = F.xxhash64(
        "url", "status", "headers", "payload_digest", "payload"
    ).alias("content")
    headers = F.transform(
        F.coalesce("headers", F.array()),
        lambda header: header.withField("name", F.lower(header["name"])),
    )
    original_key = F.when(
        is_full_response, F.struct("date", "record_id", content_hash)
    ).alias("original")
    revisit = F.when(
        is_revisit,
        F.struct("record_id", "url", "payload_digest", headers.alias("headers")),
    )

    events = records.select(
        canonical_url(F.col("url")).alias("key"),
        "date",
        original_key,
        revisit.alias("revisit"),
    )
    revisits = checkpoint(
        _match_previous_response(
            checkpoint(events).filter("original IS NOT NULL OR revisit IS NOT NULL")
        )
    )
    matched = revisits.filter("original IS NOT NULL")
    salt_counts = compute_salt_counts(
        matched.groupBy("original").agg(F.count("*").alias(N_ROWS)),
        "original",
        matched.count(),
    )

    stored_response = F.struct(
        "status", "payload_digest", headers.alias("headers"), "payload"
    ).alias("stored")
    responses = records.select(
        F.inline(F.array(F.struct(original_key, stored_response)))
    ).filter("original IS NOT NULL")
    matched, responses = salt_join_inputs(matched, responses, "original", salt_counts)
    joined = matched.join(
        responses.dropDuplicates(["original", SALT]).hint("merge"), ["original", SALT]
    ).drop(SALT)
    return _restore_responses(
        joined.unionByName(
            revisits.filter("original IS NULL"), allowMissingColumns=True
        ),
        require_validator,
    )


def _match_previous_response(events: DataFrame) -> DataFrame:
    """As-of join each revisit to the ``original`` of the latest earlier response with the same key."""
    has_key_and_date = F.col("key").isNotNull() & F.col("date").isNotNull()
    order_cols = ["date", "original"]
    valid_events = events.filter(has_key_and_date).withColumn(
        "tie", F.xxhash64("revisit")
    )
    running_window = (
        Window.partitionBy(SLICE_COL, "key")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sliced = with_range_slices(valid_events, ["key", *order_cols, "tie"]).drop("tie")
    sliced = checkpoint(
        sliced.withColumn(
            "original", F.last("original", ignorenulls=True).over(running_window)
        )
    )

    # Only the last key of a slice can continue into the next slice, so one carry-over row per slice is enough.
    slice_window = Window.orderBy(SLICE_COL)
    slice_ends = (
        sliced.groupBy(SLICE_COL)
        .agg(F.max(F.struct("key", "original")).alias("last"))
        .select(SLICE_COL, "last.*")
    )
    latest_original = (
        F.max("original").over(slice_window.partitionBy("key")).alias("carried")
    )
    carry_over = slice_ends.coalesce(1).select(
        F.lead(SLICE_COL).over(slice_window).alias(SLICE_COL), "key", latest_original
    )
    revisits = sliced.filter("revisit IS NOT NULL").join(
        F.broadcast(carry_over), [SLICE_COL, "key"], "left"
    )
    matched = revisits.select(
        "key", "date", F.coalesce("original", "carried").alias("original"), "revisit"
    )
    return matched.unionByName(
        events.filter(~has_key_and_date & F.col("revisit").isNotNull())
    )


def _restore_responses(pairs: DataFrame, require_validator: bool) -> DataFrame:
    new_headers = F.col("revisit.headers")
    old_headers = F.col("stored.headers")
    digests_match = F.lower("revisit.payload_digest") == F.lower(
        "stored.payload_digest"
    )
    # A strong ETag matches only the same strong ETag; a weak one matches the same tag, weak or strong.
    etags_match = _value(new_headers, "etag").isin(
        _value(old_headers, "etag"), F.concat(F.lit("W/"), _value(old_headers, "etag"))
    )
    validators_match = F.coalesce(
        etags_match,
        _value(new_headers, "last-modified") == _value(old_headers, "last-modified"),
        digests_match,
    )
    outcome = (
        F.when(F.col("key").isNull() | F.col("date").isNull(), "unplaced")
        .when(F.col("original").isNull(), "no_earlier_response")
        .when(~validators_match | ~digests_match, "validator_mismatch")
        .when(validators_match.isNull() & F.lit(require_validator), "unverified")
        .otherwise("resolved")
    )

    def merge_headers(updates: Column) -> Column:
        return F.concat(
            F.filter(
                old_headers,
                lambda header: ~F.array_contains(updates["name"], header["name"]),
            ),
            updates,
        )

    headers = let(
        F.filter(new_headers, lambda header: header["name"].isin(*UPDATED_HEADERS)),
        merge_headers,
    )
    is_resolved = F.col("outcome") == "resolved"
    return pairs.withColumn("outcome", outcome).select(
        "revisit.record_id",
        "revisit.url",
        F.col("key").alias("canonical_url"),
        "date",
        "outcome",
        F.col("original.record_id").alias("original_id"),
        F.col("original.date").alias("original_date"),
        F.when(is_resolved, F.col("stored.status")).alias("status"),
        F.when(is_resolved, headers).alias("headers"),
        F.when(is_resolved, F.col("stored.payload")).alias("payload"),
    )


def _parse_header(line: Column) -> Column:
    value = F.btrim(F.substr(line, F.instr(line, ":") + 1), F.lit(" \t"))
    return F.struct(
        F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"),
        value.alias("value"),
    )


def _value(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _normalize_percent_encoding(url: Column) -> Column:
    def normalize_escape(part: Column) -> Column:
        hex_code = F.upper(F.substring(part, 2, 2))
        escape = F.when(
            hex_code.rlike(UNRESERVED_HEX_PATTERN), F.unhex(hex_code).cast("string")
        ).otherwise(F.concat(F.lit("%"), hex_code))
        return F.when(
            part.rlike("^%[0-9A-Fa-f]{2}"), F.concat(escape, F.substr(part, F.lit(4)))
        ).otherwise(part)

    return F.when(
        url.contains("%"),
        F.array_join(F.transform(F.split(url, "(?=%)"), normalize_escape), ""),
    ).otherwise(url)


def _resolve_path_segment(path: Column, segment: Column) -> Column:
    parent = F.slice(path, 1, F.greatest(F.size(path) - 1, F.lit(0)))
    return (
        F.when(segment == ".", path)
        .when(segment == "..", parent)
        .otherwise(F.array_append(path, segment))
    )
