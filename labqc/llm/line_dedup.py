"""Corpus-wide deduplication of passages using sliding windows of lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    col,
    collect_set,
    concat,
    flatten,
    isnull,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from labqc.llm.arrays import total_span_length, merge_spans, indices, let
from labqc.llm.documents import document_key, with_document_key, repartition_if_small
from labqc.operators.joins import shuffle_partitions
from labqc.sources.workspace import pin

WINDOW_LINES = 3
LINE_PADDING = " \t\r\f\v"


def dedup_lines(docs: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """Deduplicate windows of ``window_lines`` consecutive lines, keeping the first occurrence.

    Each output row has ``doc_id``, the remaining ``text``, the original ``n_lines``, ``n_removed``
    and the ``removed`` line ranges (zero-based, end-exclusive).

    Lines are trimmed before comparison. Blank lines do not count towards a window, but are removed
    if they fall inside a removed passage. Occurrences are ordered by ``doc_id``, then by position
    in the text, so duplicates within a document are removed too.

    Texts that are null, empty or shorter than a window are unchanged. Null ids sort last, and rows
    with the same id are ordered by text hash. Rows with the same id and text are treated as one
    document and get the same result. Long texts are not truncated. Empty input returns no rows.
    Extra columns are ignored.
    """
    rows = _with_removed_ranges(docs.select("doc_id", "text"), window_lines)
    n_lines = when(col("row.text") != "", size(split("row.text", "\n"))).otherwise(0)
    return rows.select(
        "key.doc_id",
        _remaining_text().alias("text"),
        n_lines.cast("bigint").alias("n_lines"),
        total_span_length(col("removed")).cast("bigint").alias("n_removed"),
        "removed",
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines`` and drop documents that become blank.

    All other columns are preserved, regardless of name. Texts already null or blank are kept.
    """
    rows = _with_removed_ranges(docs, window_lines).withColumn(
        "remaining", _remaining_text()
    )
    has_content = btrim("remaining", lit(LINE_PADDING + "\n")) != ""
    retained = rows.filter((size("removed") == 0) | has_content)
    updated = retained.select(
        col("row").withField("text", col("remaining")).alias("row")
    )
    return updated.select("row.*")


def _with_removed_ranges(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each ``row`` with its ``key`` and the merged duplicate line ranges in ``removed``."""
    duplicates = _find_duplicate_windows(_windows(docs, window_lines))
    starts = duplicates.groupBy("key").agg(
        sort_array(collect_set("start")).alias("starts")
    )
    duplicate_spans = starts.select(
        "key", merge_spans(col("starts"), window_lines).alias("spans")
    )
    # Reshuffling both sides lets Spark split partitions skewed by heavily duplicated rows.
    rows = with_document_key(docs).join(
        pin(duplicate_spans).hint("merge"), "key", "left"
    )

    def to_line_ranges(non_blank_lines: Column) -> Column:
        return transform(
            "spans",
            lambda span: struct(
                non_blank_lines[span["start"]]["number"].alias("start"),
                (non_blank_lines[span["end"] - 1]["number"] + 1).alias("end"),
            ),
        )

    removed = let(_hash_non_blank_lines(col("row.text")), to_line_ranges)
    return rows.withColumn("removed", when(isnull("spans"), array()).otherwise(removed))


def _hash_non_blank_lines(text: Column) -> Column:
    """Return the ``number`` and ``hash`` of each non-blank line."""

    def hash_line(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(LINE_PADDING))
        return struct(line_number.alias("number"), xxhash64(trimmed).alias("hash"))

    lines = transform(split(text, "\n"), hash_line)
    return F.filter(lines, lambda line: line["hash"] != xxhash64(lit("")))


def _windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return one row per window: document key, ``start`` among non-blank lines and 128-bit hash."""

    def hash_windows(non_blank_lines: Column) -> Column:
        def hash_window(start: Column) -> Column:
            hashes = [non_blank_lines[start + i]["hash"] for i in range(window_lines)]
            return struct(
                xxhash64(*hashes).alias("high"), xxhash64(lit(1), *hashes).alias("low")
            )

        return transform(indices(size(non_blank_lines) - window_lines + 1), hash_window)

    windows = posexplode(let(_hash_non_blank_lines(col("text")), hash_windows)).alias(
        "start", "window"
    )
    keyed = repartition_if_small(docs.select("doc_id", "text")).select(
        document_key(), "text"
    )
    return keyed.select("key", windows).select("window.*", "key", "start")


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return all occurrences of each window except the first.

    Runs in two stages to avoid skew. Occurrences are first salted by document, which spreads a hot
    window across all tasks. Only the first occurrence per salt bucket is then compared globally.
    """

    def flag_duplicates(rows: DataFrame, *salt_cols: Column) -> DataFrame:
        position = struct("key", "start")
        window_spec = Window.partitionBy("high", "low", *salt_cols)
        return rows.withColumn("is_later", position > F.min(position).over(window_spec))

    salted_pass = flag_duplicates(
        windows, pmod(xxhash64("key"), shuffle_partitions(windows.sparkSession))
    )
    global_pass = flag_duplicates(salted_pass.filter(~col("is_later")))
    return salted_pass.filter("is_later").unionByName(global_pass.filter("is_later"))


def _remaining_text() -> Column:
    starts = concat(array(lit(0)), col("removed.end"))

    def join_remaining_lines(lines: Column) -> Column:
        stops = concat(col("removed.start"), array(size(lines)))
        segments = zip_with(
            starts, stops, lambda start, stop: F.slice(lines, start + 1, stop - start)
        )
        return array_join(flatten(segments), "\n")

    deduplicated = let(split("row.text", "\n"), join_remaining_lines)
    return when(size("removed") > 0, deduplicated).otherwise(col("row.text"))
