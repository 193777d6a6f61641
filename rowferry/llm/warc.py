"""Resolve a crawl's "not modified" revisit records to the content they refer to.

On an HTTP 304 response, a crawler stores a revisit record without a payload (ISO 28500, the
server-not-modified profile). Its content is that of the latest earlier full response for the same
URL, provided that the validators match, with the headers updated as RFC 9111 specifies for caches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowferry.llm.frames import (
    ascii_lower,
    left_join_results,
    digest,
    let,
    temp_column_name,
    materialize,
    with_struct_fields,
)
from rowferry.session import session_settings

# Headers that a 304 must not update: they are hop-by-hop or describe the stored payload's bytes.
_PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
_VALIDATORS = ("etag", "last-modified")
_NOT_MODIFIED = "/server-not-modified"
_TRACKING_PARAMETER = r"^(utm_[^=]*|gclid|fbclid)(=|$)"
_URL_PARTS = r"(?s)^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)([^?#]*)\??([^#]*)"
_COMPRESSION_CONF = {"spark.sql.parquet.compression.codec": "zstd"}
_BLANK_LINE = "\r\n\r\n"
# Time bucket sizes in microseconds for searching a URL's history: about 1 second, then 3 days.
_PERIODS = (2**20, 2**38)


def parse_records(records: DataFrame) -> DataFrame:
    """Parse the uncompressed WARC record in the binary column `record` into additional columns.

    Adds `warc_type`, `record_id`, `url`, `fetched_at` and `profile`, plus the HTTP message's
    `status`, `headers` (lower-case name and value, in order) and `payload`. Missing or malformed
    fields are null; a record without an HTTP message has no headers and an empty payload.
    `truncated` is true if the record is flagged as truncated or is shorter than its declared length.
    """

    def parse_warc_message(message: Column) -> Column:
        head = F.when(message["head"].startswith("WARC/"), message["head"])
        return let(
            _parse_headers(head),
            lambda fields: _parse_record_fields(fields, message["rest"]),
        )

    # The generator blocks predicate pushdown on the parsed fields, which would repeat the parsing.
    temp_col = temp_column_name()
    parsed = let(_split_head_and_body(F.col("record")), parse_warc_message)
    return with_struct_fields(
        records.withColumn(temp_col, F.explode(F.array(parsed))), F.col(temp_col)
    ).drop(temp_col)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no scheme.

    Scheme and host are lower-cased and an empty path becomes `/`. The default port, the fragment
    and tracking parameters are dropped, and the remaining query parameters are sorted.
    """
    origin, path, query = (
        F.regexp_extract(F.trim(url), _URL_PARTS, group) for group in (1, 2, 3)
    )
    origin = F.regexp_replace(
        ascii_lower(origin), "^(http://.*):80$|^(https://.*):443$", "$1$2"
    )
    parameters = F.array_remove(F.split(query, "&"), "")
    parameters = F.sort_array(
        F.filter(parameters, lambda pair: ~pair.rlike(_TRACKING_PARAMETER))
    )
    base_url = F.concat(
        F.nullif(origin, F.lit("")), F.coalesce(F.nullif(path, F.lit("")), F.lit("/"))
    )
    return F.concat(
        base_url, F.regexp_replace(F.array_join(parameters, "&"), "(?s)^(?=.)", "?")
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Return the not-modified revisits from `parse_records`, joined to their original responses.

    Adds `canonical_url`, plus `response_id` and `response_at` of the latest full response (status
    200, not truncated) that was fetched strictly earlier; ties are broken by the greatest id.
    `resolution` is one of:

    resolved             the ETags match or, if either is missing, the Last-Modified dates match
    unvalidated          the records have no validator in common, so only the time links them
    validator_mismatch   the revisit refers to a different version, which is not in the crawl
    no_earlier_response  none was found, or the revisit has no usable URL or date

    In the first two cases `payload` comes from the response, and `headers` are the response's,
    updated with the revisit's permitted headers. Otherwise `payload` is null and `headers` are
    unchanged. Duplicate revisits are preserved; duplicate responses count once. The lookup itself
    excludes payloads; each payload is shuffled once, when it is joined to its revisits.
    """
    url = canonical_url(F.col("url"))
    fetched_micros = F.unix_micros("fetched_at")
    is_revisit = (F.col("warc_type") == "revisit") & F.col("profile").endswith(
        _NOT_MODIFIED
    )
    is_full_response = F.expr(
        "warc_type = 'response' AND status = 200 AND truncated IS NOT TRUE"
    )
    # Responses are ranked by this key and identified by `number`. The hash breaks ties on equal ids.
    sort_key = [
        fetched_micros.alias("at"),
        "record_id",
        F.xxhash64("headers", "payload").alias("content"),
    ]
    visits_df = captures.filter(is_revisit | is_full_response).select(
        digest(url),
        fetched_micros,
        F.when(
            is_full_response,
            F.struct(*sort_key, F.monotonically_increasing_id().alias("number")),
        ),
        F.when(
            is_full_response, F.struct("record_id", "fetched_at", "headers", "payload")
        ),
    )
    with session_settings(captures.sparkSession, _COMPRESSION_CONF):
        visits_df = materialize(visits_df.toDF("place", "at", "latest", "response"))
    grouped_visits = visits_df.dropna(subset=["place", "at"]).groupBy("place", "at")
    timeline_df = _latest_before(
        grouped_visits.agg(F.max("latest").alias("latest")), _PERIODS
    )

    response_key_col = temp_column_name()
    response_col = temp_column_name()
    timeline_df = materialize(
        timeline_df.select(
            "place", "at", F.col("before.number").alias(response_key_col)
        )
    )
    responses_df = visits_df.select(
        "latest.number", F.col("response").alias(response_col)
    )
    revisits_df = captures.filter(is_revisit).withColumn("canonical_url", url)
    revisits_df = left_join_results(
        revisits_df,
        timeline_df,
        {"place": digest(F.col("canonical_url")), "at": fetched_micros},
    )
    revisits_df = left_join_results(
        revisits_df, responses_df, {"number": F.col(response_key_col)}
    )

    revisit_headers, stored_headers = (
        F.coalesce(name, F.array()) for name in ("headers", f"{response_col}.headers")
    )
    validators_match = F.coalesce(
        *(
            _normalized_validator(revisit_headers, validator)
            == _normalized_validator(stored_headers, validator)
            for validator in _VALIDATORS
        )
    )
    resolution = (
        F.when(F.col(response_col).isNull(), "no_earlier_response")
        .when(validators_match.isNull(), "unvalidated")
        .when(validators_match, "resolved")
        .otherwise("validator_mismatch")
    )
    is_usable = F.col("resolution").isin("resolved", "unvalidated")
    resolved_fields = F.struct(
        F.col(response_col)["record_id"].alias("response_id"),
        F.col(response_col)["fetched_at"].alias("response_at"),
        F.when(is_usable, _merge_headers(stored_headers, revisit_headers))
        .otherwise(F.col("headers"))
        .alias("headers"),
        F.when(is_usable, F.col(response_col)["payload"]).alias("payload"),
    )
    revisits_df = revisits_df.withColumn("resolution", resolution)
    return with_struct_fields(revisits_df, resolved_fields).drop(
        response_key_col, response_col
    )


def _latest_before(timeline: DataFrame, bucket_sizes: tuple[int, ...]) -> DataFrame:
    """For distinct (place, at, latest) rows, compute `before`: the max `latest` at an earlier `at`.

    Each window covers a single time bucket. Values from earlier buckets come from a recursive call
    on one row per bucket, so no task processes the entire history of a hot URL.
    """
    bucket_start = (
        F.col("at") - F.pmod("at", F.lit(bucket_sizes[0])) if bucket_sizes else F.lit(0)
    )
    window = Window.partitionBy("place", "start").orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    bucketed_df = timeline.withColumn("start", bucket_start)
    result_df = bucketed_df.withColumn("before", F.max("latest").over(preceding_window))
    if bucket_sizes:
        bucket_max_df = (
            bucketed_df.groupBy("place", "start")
            .agg(F.max("latest"))
            .toDF("place", "at", "latest")
        )
        prior_max_df = _latest_before(bucket_max_df, bucket_sizes[1:]).toDF(
            "place", "start", "carried"
        )
        result_df = result_df.join(prior_max_df, ["place", "start"])
        result_df = result_df.withColumn("before", F.coalesce("before", "carried"))
    return result_df.select("place", "at", "before")


def _split_head_and_body(message: Column) -> Column:
    """Split a message at its first blank line into `head` (text) and `rest` (bytes)."""

    def build_parts(data: Column, head: Column) -> Column:
        body = F.substr(data, F.octet_length(head) + len(_BLANK_LINE) + 1)
        return F.struct(F.make_valid_utf8(head).alias("head"), body.alias("rest"))

    def split_message(data: Column) -> Column:
        head = F.substring_index(data.cast("string"), _BLANK_LINE, 1)
        return let(head, lambda head_text: build_parts(data, head_text))

    return let(message, split_message)


def _parse_record_fields(warc_headers: Column, block: Column) -> Column:
    get_field = partial(_get_header, warc_headers)
    content_length = get_field("content-length").try_cast("int")
    is_complete = F.coalesce(F.length(block) >= content_length, F.lit(False))

    def build_record(message: Column) -> Column:
        status = F.regexp_extract(message["head"], r"^HTTP/\S+ (\d{3})", 1).try_cast(
            "int"
        )
        parsed_fields = {
            "warc_type": F.lower(get_field("warc-type")),
            "record_id": get_field("warc-record-id"),
            "url": F.btrim(get_field("warc-target-uri"), F.lit("<>")),
            "fetched_at": get_field("warc-date").try_cast("timestamp"),
            "profile": get_field("warc-profile"),
            "truncated": get_field("warc-truncated").isNotNull() | ~is_complete,
            "status": status,
            "headers": _parse_headers(F.when(status.isNotNull(), message["head"])),
            "payload": F.when(status.isNotNull(), message["rest"]).otherwise(
                F.lit(b"")
            ),
        }
        return F.struct(*(value.alias(name) for name, value in parsed_fields.items()))

    return let(
        _split_head_and_body(F.substring(block, 1, content_length)), build_record
    )


def _parse_headers(head: Column) -> Column:
    """Parse the headers after the start line into (name, value) structs, joining folded lines."""
    lines = F.split(
        F.regexp_replace(F.coalesce(head, F.lit("")), r"\r\n[ \t]+", " "), r"\r\n"
    )

    def parse_header_line(line: Column) -> Column:
        name, value = (
            F.btrim(F.split(line, ":", 2)[part], F.lit(" \t")) for part in (0, 1)
        )
        return F.struct(F.lower(name).alias("name"), value.alias("value"))

    header_lines = F.filter(lines, lambda line, i: (i > 0) & line.contains(":"))
    return F.transform(header_lines, parse_header_line)


def _get_header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _normalized_validator(headers: Column, name: str) -> Column:
    """Return a validator header's value for comparison, without the weak ETag prefix `W/`."""
    return F.regexp_replace(_get_header(headers, name), "^W/", "")


def _merge_headers(stored_headers: Column, revisit_headers: Column) -> Column:
    connection_headers = F.filter(
        revisit_headers, lambda header: header["name"] == "connection"
    )
    options = F.array_join(connection_headers["value"], ",")
    protected_names = F.concat(
        F.lit(list(_PROTECTED_HEADERS)), F.split(F.lower(options), r"\s*,\s*")
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        def filter_headers(excluded: Column) -> Column:
            return F.filter(
                headers, lambda header: ~F.array_contains(excluded, header["name"])
            )

        return let(names, filter_headers)

    return let(
        drop_headers(revisit_headers, protected_names),
        lambda updates: F.concat(
            drop_headers(stored_headers, updates["name"]), updates
        ),
    )
