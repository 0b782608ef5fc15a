"""Tests for line deduplication using worked examples and a sequential reference."""

import random

import pytest
from xxhash import xxh64_digest

from labqc.llm import queries
from labqc.llm.line_dedup import dedup_lines, remove_repeated_lines
from labqc.operators import joins
from tests.llm.support import CLASHING_COLUMN_NAMES, documents
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("only_spark_expressions")


def reference_line_dedup(rows):
    def sort_key(row):
        digest = int.from_bytes(xxh64_digest(row[1] or "", 42), signed=True)
        return row[0] is None, row[0], digest

    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=sort_key):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (i, trimmed)
            for i, line in enumerate(lines)
            if (trimmed := line.strip(" \t\r\f\v"))
        ]
        for window in zip(non_blank, non_blank[1:], non_blank[2:], strict=False):
            line_numbers, contents = zip(*window, strict=True)
            if contents in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(contents)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        results[doc_id, text] = (doc_id, text and deduped_text, len(removed))
    return [results[row] for row in rows]


def test_dedup_lines_matches_reference(rows, docs):
    assert_same_rows(
        dedup_lines(docs).select("doc_id", "text", "n_removed"),
        reference_line_dedup(rows),
    )


def test_frequent_windows_match_reference_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_MEASURED_BYTES", -1)
    rng = random.Random(1)
    lines = ["a", "a", "a\r", " b", "c", "d", "e", "f", ""]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(15)))) for i in range(300)]
    result = dedup_lines(documents(spark, rows))
    assert_same_rows(
        result.select("doc_id", "text", "n_removed"), reference_line_dedup(rows)
    )


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    rows = [
        (3, "x\na\nb\nc\nd\ny\nb\n\nc\r\nd\nz"),
        (1, "a\nb\nc\nd"),
        (2, "a\nb\nother\nc\nd"),
        (4, "p\nq\nr\np\nq\nr"),
    ]
    assert_same_rows(
        dedup_lines(documents(spark, rows)),
        [
            (1, "a\nb\nc\nd", 4, 0, []),
            (2, "a\nb\nother\nc\nd", 5, 0, []),
            (3, "x\ny\nz", 11, 8, [{"start": 1, "end": 5}, {"start": 6, "end": 10}]),
            (4, "p\nq\nr", 6, 3, [{"start": 3, "end": 6}]),
        ],
    )


def test_filter_drops_only_documents_emptied_by_dedup_and_preserves_columns(spark):
    docs = documents(
        spark, list(enumerate(["a\nb\nc", "a\nb\nc\n", "a\nb\nc\nd", "", None], 1))
    )
    result = remove_repeated_lines(docs)
    assert result.columns == docs.columns
    expected = [(1, "a\nb\nc"), (3, "d"), (4, ""), (5, None)]
    assert_same_rows(
        result.drop("lang", "n_chars"),
        [(*row, *CLASHING_COLUMN_NAMES) for row in expected],
    )


def test_query_matches_reference_on_full_table(spark, small_dir, realistic_rows):
    result = queries.line_dedup(spark, small_dir).select("doc_id", "text", "n_removed")
    assert_same_rows(result, reference_line_dedup(realistic_rows))
