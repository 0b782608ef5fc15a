"""Group near-duplicate documents by their SimHash fingerprints."""

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    pmod,
    posexplode,
    shiftleft,
    xxhash64,
)
from xxhash import xxh64_intdigest

from labqc.llm.batches import Batches, iter_blocks, iter_groups, map_batches
from labqc.llm.documents import (
    KEY_TYPE,
    document_key,
    with_document_key,
    repartition_if_small,
)
from labqc.llm.gray_index import GrayIndex
from labqc.operators.graph import with_connected_components
from labqc.operators.joins import join_derived, join_salted, shuffle_partitions
from labqc.sources.workspace import pin

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_SIZE = 64 * 1024
HASH_SEED = 42
SHINGLES_PER_STEP = 32 * 1024


def near_duplicate_groups(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected
    component is identified by its minimum ``doc_id``. The search is exact: ``bucket_size`` only
    limits the number of fingerprints in one tree of the index.

    A null or blank text has fingerprint 0 and is matched normally. Duplicate rows each get a
    result. Rows with a null id are included, and a component of only such rows has a null id. Long
    texts are not truncated, empty input produces no rows, and extra columns are ignored.
    """
    fingerprints = pin(_compute_fingerprints(docs, shingle_size))
    components = pin(_find_components(fingerprints, max_distance, bucket_size))
    labels = components.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    labeled = join_salted(
        components.select("fingerprint", "root"), labels, ["root"]
    ).drop("root")
    return join_salted(fingerprints, labeled, ["fingerprint"]).select(
        "key.doc_id", *labeled.columns
    )


def remove_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the lowest id in each component of ``near_duplicate_groups``.

    Ties are broken by a hash of the text, and exact duplicate rows are kept once. All columns are
    preserved, regardless of their names.
    """
    components = _find_components(
        _compute_fingerprints(docs, shingle_size), max_distance, bucket_size
    )
    canonical_keys = components.groupBy("root").agg(F.min("first").alias("key"))
    unique_docs = with_document_key(docs).dropDuplicates(["key"])
    return unique_docs.join(canonical_keys.hint("merge"), "key").select("row.*")


def fingerprint(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bits set in over half of its word shingles' XXH64 hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text with fewer than ``shingle_size``
    words is treated as a single shingle.
    """
    words = text.lower().split()
    shifted = (words[i:] for i in range(min(shingle_size, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges spanning each near-duplicate component of the distinct ``fingerprint`` values.

    Each task indexes one bounded group of buckets (a cell) at a time, and emits at most one edge
    per fingerprint in that cell, regardless of how many matches it has.
    """

    def search_cells(batches: Batches) -> Batches:
        for _, cell_batches in iter_groups(batches, "cell"):
            cell = pa.concat_batches(list(cell_batches))
            values = cell["fingerprint"].to_numpy()
            roots = np.arange(len(values))
            index = GrayIndex(values.view(np.uint64), cell["bucket"].to_numpy())
            for left, right in index.links(max_distance):
                _union_sets(roots, left, right)
            is_non_root = values != values[roots]
            yield pa.record_batch(
                {"left": values[is_non_root], "right": values[roots[is_non_root]]}
            )

    spark = fingerprints.sparkSession
    entries = _buckets(fingerprints, max_distance, bucket_size)
    num_cells = spark.sparkContext.defaultParallelism + entries.count() // bucket_size
    cell_entries = entries.withColumn(
        "cell", pmod("bucket", lit(num_cells)).cast("int")
    )
    num_partitions = min(num_cells, shuffle_partitions(spark))
    sorted_entries = cell_entries.repartitionById(
        num_partitions, "cell"
    ).sortWithinPartitions("cell")
    return map_batches(sorted_entries, search_cells, "left long, right long")


def _compute_fingerprints(docs: DataFrame, shingle_size: int) -> DataFrame:
    def fingerprint_batches(batches: Batches) -> Batches:
        for block in iter_blocks(batches):
            values = [
                fingerprint(text, shingle_size) for text in block["text"].to_pylist()
            ]
            yield pa.record_batch({"key": block["key"], "fingerprint": values})

    content = coalesce(col("text").cast("binary"), lit(b"")).alias("text")
    keyed_docs = repartition_if_small(docs.select("doc_id", "text")).select(
        document_key(), content
    )
    return map_batches(
        keyed_docs, fingerprint_batches, f"key {KEY_TYPE}, fingerprint long"
    )


def _find_components(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return each distinct fingerprint with its minimum key (``first``) and component ``root``."""
    vertices = pin(fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first")))
    edges = find_spanning_edges(
        vertices.select("fingerprint"), max_distance, bucket_size
    )
    return with_connected_components(vertices, "fingerprint", edges, "root")


def _buckets(fingerprints: DataFrame, max_distance: int, bucket_size: int) -> DataFrame:
    """Assign fingerprints to buckets of at most ``bucket_size``, co-locating every matching pair.

    When the bits are split into ``max_distance + 1`` blocks, matching fingerprints agree on at
    least one whole block, so each is assigned to one bucket per block. Oversized buckets are split
    recursively on the bits in which their members still differ.
    """
    # A bucket above this size has at least one differing bit per block, so splits make progress.
    bucket_size = max(bucket_size, 2**max_distance)
    masks = _build_block_masks(col("differing"), max_distance + 1).alias("masks")
    initial_masks = (
        fingerprints.sparkSession.range(-1, 0)
        .toDF("differing")
        .select(masks)
        .first()
        .masks
    )
    initial_columns = {
        "bucket": lit(0),
        "masks": lit(initial_masks).cast("array<bigint>"),
    }
    pending = fingerprints.withColumns(initial_columns)
    finalized = []
    while True:
        bucket = xxhash64("bucket", "block", col("fingerprint").bitwiseAND(col("mask")))
        pending = pending.select("*", posexplode("masks").alias("block", "mask"))
        pending = pending.select("fingerprint", bucket.alias("bucket"))

        diff_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("differing")
        )
        bucket_stats = pending.groupBy("bucket").agg(
            count("*").alias("size"), diff_bits
        )
        oversized = pin(
            bucket_stats.filter(col("size") > bucket_size).select("bucket", masks)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, pending)
        pending = pin(join_derived(pending, oversized, ["bucket"]))
        finalized.append(pending.filter(isnull("masks")).drop("masks"))
        pending = pending.filter(isnotnull("masks"))


def _build_block_masks(bits: Column, num_blocks: int) -> Column:
    """Distribute the set ``bits`` round-robin across ``num_blocks`` bitmasks."""
    single_bits = array(
        *(shiftleft(lit(1).cast("bigint"), shift) for shift in range(64))
    )

    def assign_bit(masks: Column, bit: Column) -> Column:
        return array_append(F.slice(masks, 2, num_blocks - 1), masks[0].bitwiseOR(bit))

    set_bits = F.filter(single_bits, lambda bit: bits.bitwiseAND(bit) != 0)
    return aggregate(set_bits, lit([0] * num_blocks).cast("array<bigint>"), assign_bit)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs in place in a union-find array that maps each element to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
