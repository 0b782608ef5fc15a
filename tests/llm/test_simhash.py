"""Tests for SimHash fingerprints, the Gray-order index and grouping against all-pairs search."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from labqc.llm import gray_index, queries, simhash
from labqc.llm.gray_index import GrayIndex, gray_rank
from labqc.llm.simhash import (
    remove_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.support import split_ascii_words, documents
from tests.support import assert_same_rows, get_physical_plan, collect_tuples


def reference_fingerprint(text):
    words = split_ascii_words(text)
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def signed(value):
    return int.from_bytes(value.to_bytes(8), signed=True)


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return components


def find_near_pairs(values, distance=3):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def reference_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {value for _, value in fingerprints}
    components = connected_components(distinct, find_near_pairs(distinct))
    for doc_id, value in fingerprints:
        member_ids = (
            i
            for i, other in fingerprints
            if other in components[value] and i is not None
        )
        yield doc_id, value, min(member_ids, default=None)


def make_clustered_fingerprints(count, free_bits=64):
    """Generate fingerprints by flipping a few of the lowest ``free_bits`` bits of earlier ones."""
    rng = random.Random(count)
    values = [rng.getrandbits(64) for _ in range(3)]
    while len(values) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(free_bits), rng.randrange(1, 7))
        )
        values.append(rng.choice(values) ^ flip_mask)
    return list(dict.fromkeys(values))


def test_gray_rank_inverts_gray_code():
    ranks = np.array([*range(100), 2**63, 2**64 - 1], np.uint64)
    assert gray_rank(ranks ^ ranks >> np.uint64(1)).tolist() == ranks.tolist()


@pytest.mark.parametrize("distance", [0, 3, 9])
def test_index_matches_brute_force_pairs_within_each_bucket(distance, monkeypatch):
    monkeypatch.setattr(gray_index, "VISITS_PER_STEP", 300)
    values = make_clustered_fingerprints(700)
    buckets = {value: min(i % 40, 2) if i else 9 for i, value in enumerate(values)}
    index = GrayIndex(np.array(values, np.uint64), np.array(list(buckets.values())))
    pairs = [
        sorted(pair)
        for batch in index.links(distance)
        for pair in zip(*batch, strict=True)
    ]
    expected = [
        (a, b) for a, b in find_near_pairs(values, distance) if buckets[a] == buckets[b]
    ]
    assert_same_rows([(values[a], values[b]) for a, b in pairs], expected)


def test_splitting_oversized_buckets_preserves_connected_components(spark):
    values = list(map(signed, make_clustered_fingerprints(400, free_bits=30)))
    fingerprints = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    for size in (1000, 8):
        sizes = collect_tuples(
            simhash._buckets(fingerprints, 3, size).groupBy("bucket").count()
        )
        assert (max(count for _, count in sizes) <= 8) == (size == 8)
        edges = collect_tuples(find_spanning_edges(fingerprints, bucket_size=size))
        assert connected_components(values, edges) == connected_components(
            values, find_near_pairs(values)
        )


def test_groups_match_all_pairs_reference(rows, docs):
    expected = [
        (doc_id, signed(value), group_id)
        for doc_id, value, group_id in reference_groups(rows)
    ]
    assert_same_rows(near_duplicate_groups(docs), expected)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, text), (3, text + " more"), (3, text + " more"), (None, text.upper())]
    rows += [
        (7, None),
        (8, ""),
        (None, "has no id"),
        (9, "one text"),
        (9, "and another"),
    ]
    docs = documents(spark, rows)
    deduped_df = remove_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id", "text"), [rows[1], rows[4], *rows[6:]])


def test_dedup_shuffles_document_text_only_once(spark, small_dir):
    deduped_df = remove_near_duplicates(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    plan_above_scan = get_physical_plan(deduped_df).partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1


def test_query_formats_fingerprints_as_hex(spark, small_dir, realistic_rows):
    expected = [
        (i, f"{value:016x}", group_id)
        for i, value, group_id in reference_groups(realistic_rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, small_dir), expected)
