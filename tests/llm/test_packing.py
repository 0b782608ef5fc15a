"""Tests for sum-of-squares bin packing and the token round trip through packed sequences."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from labqc.llm import queries
from labqc.llm.packing import SumOfSquaresPacker, assemble_sequences, pack_documents
from tests.llm.support import documents, token_ids
from tests.support import assert_same_rows, read_rows, collect_tuples


def sum_squared_counts(levels, capacity):
    return sum(
        n * n
        for n in Counter(level for level in levels if 0 < level < capacity).values()
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_packer_minimises_sum_of_squares_and_breaks_ties_by_fullest_bin(sizes):
    packer = SumOfSquaresPacker(12)
    levels = [0] * (len(sizes) + 1)
    for size in sizes:
        candidates = [
            (
                sum_squared_counts([*levels[:i], level + size, *levels[i + 1 :]], 12),
                -level,
            )
            for i, level in enumerate(levels)
            if level + size <= 12
        ]
        bin_id, offset = packer.place(size)
        assert offset == levels[bin_id]
        levels[bin_id] += size
        assert (sum_squared_counts(levels, 12), -offset) == min(candidates)


def test_packs_each_token_once_without_gaps(rows, docs):
    chunks = pack_documents(docs, capacity=64, lane_bytes=100_000).collect()
    expected = [
        (doc_id, start, len(ids), ids[start : start + 64])
        for doc_id, ids in ((doc_id, token_ids(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    ]
    actual = [
        (
            chunk.doc_id,
            chunk.start,
            chunk.doc_tokens,
            np.frombuffer(chunk.ids, "<u4").tolist(),
        )
        for chunk in chunks
    ]
    assert_same_rows(actual, expected)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values(), default=0) <= 64


def test_packing_is_independent_of_partitioning(spark, realistic_rows, spark_settings):
    expected = collect_tuples(
        pack_documents(documents(spark, realistic_rows), lane_bytes=100_000)
    )
    spark_settings("spark.sql.shuffle.partitions", "2")
    shuffled_df = documents(spark, realistic_rows[::-1]).repartition(5)
    assert_same_rows(pack_documents(shuffled_df, lane_bytes=100_000), expected)


def test_assembled_sequences_are_padded(spark):
    chunks = pack_documents(
        documents(spark, [(1, "a b"), (2, None), (3, "c")]), capacity=8
    )
    (sequence,) = assemble_sequences(chunks, capacity=8, pad_id=9).collect()
    ids = np.frombuffer(sequence.ids, "<u4").tolist()
    assert ids == [*token_ids("a b"), *token_ids("c"), 0, 9, 9]
    assert (sequence.n_tokens, sequence.offsets, sequence.doc_ids) == (
        6,
        [0, 3, 5],
        [1, 3, 2],
    )


def test_query_keeps_padding_below_two_percent(spark, medium_dir):
    ids = {
        row["doc_id"]: token_ids(row["text"])
        for row in read_rows(medium_dir, "documents")
    }
    chunks = queries.packed_sequences(spark, medium_dir).collect()
    for chunk in chunks:
        expected_ids = ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4"))
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))
    assert sum(map(len, ids.values())) > 0.98 * 1024 * len(
        {chunk.sequence_id for chunk in chunks}
    )
