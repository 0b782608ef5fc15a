"""Read and write WARC files (ISO 28500) as DataFrames with one row per record.

A record has ``headers``, an ordered array of ``name``/``value`` structs, and a binary ``block``.
"""

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    get,
    isnotnull,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    split,
    struct,
    substring,
    substring_index,
    to_json,
    transform,
    translate,
    trim,
)

from labqc.errors import InputError
from labqc.llm import files
from labqc.llm.arrays import let
from labqc.llm.batches import BLOCK_BYTES, Batches, iter_blocks, map_batches
from labqc.operators.joins import shuffle_partitions
from labqc.sources.storage import Storage

VERSION = "WARC/1.1"
CRLF = "\r\n"
FILE_BYTES = 256 * 1024 * 1024
WARC_FILE_GLOB = "*.{warc,warc.gz,wat.gz,wet.gz}"
MANIFEST = "manifest"
# The Base32 alphabets used by Spark's ``conv`` and by RFC 4648, respectively.
BASE32_DIGITS = ("0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)\s*$", re.IGNORECASE | re.MULTILINE
)


def header(name: str, headers_col: str = "headers") -> Column:
    """Return the value of the first header matching ``name`` (case-insensitive), or null."""
    matches = F.filter(headers_col, lambda field: lower(field["name"]) == name.lower())
    return get(matches, 0)["value"]


def digest(content: Column) -> Column:
    """Return the SHA-1 digest of ``content`` in the ``sha1:<base32>`` format of web archives."""

    def to_base32(hex_digest: Column) -> Column:
        groups = (
            conv(substring(hex_digest, 1 + i, 10), 16, 32) for i in range(0, 40, 10)
        )
        return translate(
            concat(*(lpad(group, 8, "0") for group in groups)), *BASE32_DIGITS
        )

    return concat(lit("sha1:"), let(sha1(content), to_base32))


def record_id(*key_cols: Column) -> Column:
    """Build a name-based UUID from ``key_cols``, so that record ids are stable across reruns."""
    uuid_pattern = r"^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    hex_digest = sha1(to_json(array(*(col.cast("string") for col in key_cols))))
    return regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def build_headers(fields: Mapping[str, Column], block: Column) -> Column:
    """Build a record's headers from the non-null ``fields`` and the block's digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": octet_length(block),
    }
    entries = (
        struct(lit(name).alias("name"), value.cast("string").alias("value"))
        for name, value in fields.items()
    )
    return F.filter(array(*entries), lambda field: isnotnull(field["value"])).alias(
        "headers"
    )


def write_warc(
    records: DataFrame,
    output_dir: str,
    file_bytes: int = FILE_BYTES,
    compression_level: int = 1,
) -> DataFrame:
    """Write records to a new ``output_dir``, one gzip member each, and return the manifest.

    Each task writes its records in order and rolls over to a new file after ``file_bytes``. The
    ``manifest`` table is written last and lists only the files from successful task attempts. Line
    breaks in headers are replaced with spaces, null blocks are written as empty, and
    ``Content-Length`` is recomputed from the block.
    """
    spark = records.sparkSession
    root = files.qualified(spark, output_dir)

    def write_files(batches: Batches) -> Batches:
        blocks = iter_blocks(batches, "record")
        record_iter = chain.from_iterable(
            block["record"].to_pylist() for block in blocks
        )
        for first_record in record_iter:
            name = (
                files.unique_attempt_name(f"part-{TaskContext.get().partitionId():06d}")
                + ".warc.gz"
            )
            entry = {"name": name, "n_records": 0, "n_bytes": 0}
            with files.create(f"{root}/{name}") as file:
                for record in chain([first_record], record_iter):
                    gzip_member = gzip.compress(record, compression_level, mtime=0)
                    entry["n_records"] += 1
                    entry["n_bytes"] += file.write(gzip_member)
                    if entry["n_bytes"] >= file_bytes:
                        break
            yield pa.RecordBatch.from_pylist([entry])

    serialized = records.select(_serialize_record())
    manifest = map_batches(
        serialized, write_files, "name string, n_records long, n_bytes long"
    )
    manifest.write.parquet(f"{root}/{MANIFEST}")
    return spark.read.parquet(f"{root}/{MANIFEST}")


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files in a directory's manifest, or all of its WARC files if it has no manifest.

    Files may be uncompressed or gzipped, and each is streamed by a single task. A corrupt file
    raises an error.
    """
    root = files.qualified(spark, input_dir)

    def read_files(batches: Batches) -> Batches:
        records, buffered_bytes = [], 0
        for name in chain.from_iterable(batch["name"].to_pylist() for batch in batches):
            for raw_headers, block in _iter_records(f"{root}/{name}"):
                records.append({"head": raw_headers, "block": block})
                buffered_bytes += len(raw_headers) + len(block)
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(records)
                    records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)

    if Storage(spark).exists(f"{root}/{MANIFEST}"):
        file_names = spark.read.parquet(f"{root}/{MANIFEST}").select("name")
    else:
        listing = spark.read.load(root, "binaryFile", pathGlobFilter=WARC_FILE_GLOB)
        file_names = listing.select(substring_index("path", "/", -1).alias("name"))
    partitioned = file_names.repartitionByRange(
        min(file_names.count(), shuffle_partitions(spark)) or 1, "name"
    )
    raw_records = map_batches(partitioned, read_files, "head string, block binary")
    return raw_records.select(_parse_headers(F.col("head")), "block")


def _serialize_record() -> Column:
    def format_header(field: Column) -> Column:
        line = concat_ws(": ", field["name"], field["value"])
        return replace(replace(line, lit("\r"), lit(" ")), lit("\n"), lit(" "))

    block = coalesce("block", lit(b""))
    fields = F.filter("headers", lambda field: lower(field["name"]) != "content-length")
    length_line = concat(lit("Content-Length: "), octet_length(block).cast("string"))
    raw_headers = concat_ws(
        CRLF, lit(VERSION), transform(fields, format_header), length_line
    )
    blank_line = lit(2 * CRLF.encode())
    return concat(raw_headers.cast("binary"), blank_line, block, blank_line).alias(
        "record"
    )


def _parse_headers(raw_headers: Column) -> Column:
    def parse_field(line: Column) -> Column:
        name, value = (trim(get(split(line, ":", 2), i)) for i in (0, 1))
        return struct(name.alias("name"), value.alias("value"))

    return transform(split(raw_headers, "\n"), parse_field).alias("headers")


def _iter_records(uri: str) -> Iterator[tuple[str, bytes]]:
    """Yield the unfolded header lines and content block of each record in a file."""
    with io.BufferedReader(files.stream(uri), 256 * 1024) as file:
        for version_line in filter(bytes.strip, file):
            lines = []
            while line := file.readline().rstrip(b"\r\n"):
                is_continuation = lines and line.startswith((b" ", b"\t"))
                lines.append(
                    lines.pop() + b" " + line.lstrip() if is_continuation else line
                )
            raw_headers = b"\n".join(lines)
            length_match = _CONTENT_LENGTH.search(raw_headers)
            if not version_line.startswith(b"WARC/") or not length_match:
                raise InputError(f"{uri} has something that is not a WARC record")
            block = file.read(int(length_match[1]))
            if len(block) < int(length_match[1]):
                raise InputError(f"{uri} ends in the middle of a record")
            yield raw_headers.decode(errors="replace"), block
