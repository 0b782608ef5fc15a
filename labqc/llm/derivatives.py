"""Derive metadata (WAT) and plain-text (WET) records from WARC response records."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    inline,
    lit,
    map_from_arrays,
    struct,
    to_json,
    transform,
)

from labqc.llm.batches import Batches, iter_blocks, map_batches
from labqc.llm.warc import digest, header, build_headers, record_id
from labqc.llm.web_pages import FIELDS_TYPE, RESPONSE_TYPE, read_response

PARSED_SCHEMA = pa.schema(
    {"source": FIELDS_TYPE, "block_digest": pa.string(), "response": RESPONSE_TYPE}
)


def build_derived_records(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` and a ``conversion`` record for each WARC ``response`` in ``records``.

    Both reference the response by its id, URI and date, and each other by ``WARC-Concurrent-To``.
    The metadata record is JSON containing all WARC and HTTP headers of the source, its block and
    payload digests, and the page's title, meta tags and links. The conversion record is the page's
    text. No shuffle is needed. Ids are derived from the source, so they are stable across reruns.

    Records of other types, or without headers, are skipped. A null, empty or unparseable block
    produces empty text. Headers missing from the source are omitted. Duplicate responses produce
    duplicate records. Long pages are not truncated, an empty input returns no records, and columns
    other than ``headers`` and ``block`` are ignored.
    """

    def parse_responses(batches: Batches) -> Batches:
        for batch in iter_blocks(batches, "block"):
            responses = pa.array(
                map(read_response, batch["block"].to_pylist()), RESPONSE_TYPE
            )
            yield batch.drop_columns("block").append_column("response", responses)

    block = coalesce("block", lit(b""))
    responses = records.filter(header("WARC-Type") == "response").select(
        col("headers").alias("source"),
        digest(block).alias("block_digest"),
        block.alias("block"),
    )
    parsed = map_batches(responses, parse_responses, PARSED_SCHEMA).withColumns(
        {
            "source_id": header("WARC-Record-ID", "source"),
            "uri": header("WARC-Target-URI", "source"),
            "date": header("WARC-Date", "source"),
        }
    )

    def build_record(
        record_type: str, sibling_type: str, content_type: str, content: Column
    ) -> Column:
        return struct(
            lit(record_type).alias("kind"),
            _derived_id(record_type).alias("id"),
            _derived_id(sibling_type).alias("sibling_id"),
            lit(content_type).alias("content_type"),
            content.cast("binary").alias("block"),
        )

    derived_records = array(
        build_record(
            "metadata", "conversion", "application/json", _build_envelope_json()
        ),
        build_record(
            "conversion", "metadata", "text/plain; charset=utf-8", col("response.text")
        ),
    )
    header_columns = {
        "WARC-Type": "kind",
        "WARC-Record-ID": "id",
        "WARC-Date": "date",
        "WARC-Target-URI": "uri",
        "WARC-Refers-To": "source_id",
        "WARC-Concurrent-To": "sibling_id",
        "Content-Type": "content_type",
    }
    headers = build_headers(
        {name: col(column) for name, column in header_columns.items()}, col("block")
    )
    return parsed.select("source_id", "uri", "date", inline(derived_records)).select(
        headers, "block"
    )


def _derived_id(record_type: str) -> Column:
    return record_id(
        lit(record_type), col("source_id"), col("uri"), col("block_digest")
    )


def _build_envelope_json() -> Column:
    response = col("response")
    html_metadata = {
        "Head": {"Title": response["title"], "Metas": response["metas"]},
        "Links": response["links"],
    }
    envelope = {
        "Format": lit("WARC"),
        "WARC-Header-Metadata": _headers_to_map(col("source")),
        "Payload-Metadata": {
            "Block-Digest": col("block_digest"),
            "HTTP-Response-Metadata": {
                "Response-Message": {"Status": response["status"]},
                "Headers": _headers_to_map(response["headers"]),
                "Entity-Length": response["payload_length"],
                "Entity-Digest": response["payload_digest"],
                "HTML-Metadata": html_metadata,
            },
        },
    }
    return to_json(_to_nested_struct({"Envelope": envelope}))


def _to_nested_struct(value: dict | Column) -> Column:
    if not isinstance(value, dict):
        return value
    return struct(
        *(_to_nested_struct(child).alias(name) for name, child in value.items())
    )


def _headers_to_map(fields: Column) -> Column:
    """Convert headers to a map, joining the values of a repeated header with commas as in HTTP."""

    def join_values(name: Column) -> Column:
        return array_join(
            F.filter(fields, lambda field: field["name"] == name)["value"], ", "
        )

    names = array_distinct(array_compact(fields["name"]))
    return map_from_arrays(names, transform(names, join_values))
