"""Hash word n-grams and partition them across the shards of a model.

One n-gram starts at each position of a text. N-grams are partitioned by the hash of their first
word, so each shard holds complete subtrees of the trie. Prefixes too frequent for one shard are
*hot prefixes*: an n-gram that starts with one is partitioned by its shortest non-hot prefix
instead. This prevents skew from frequent words, bigrams or passages.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc
from xxhash import xxh3_64_intdigest

from labqc.llm.batches import (
    BLOCK_BYTES,
    Batches,
    iter_blocks,
    map_batches,
    combine_hashes,
    sizes_to_offsets,
    find_run_offsets,
)

# Sentinel that marks both the start and the end of a text.
BOUNDARY_HASH = 0
# Key of the empty prefix, which is always hot.
ROOT_KEY = 1
# A non-hot prefix covers at most ``2 / HOT_PREFIXES_PER_SHARD`` of an average shard's n-grams.
HOT_PREFIXES_PER_SHARD = 4
# Bytes of text (about 20 words) whose n-grams justify the overhead of one shuffle message.
TEXT_BYTES_PER_MESSAGE = 128


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of ``order`` hashes per start marker and word, and each text's row offset.

    Lowercasing and whitespace splitting are ASCII-only.
    """
    padding = np.full(order, BOUNDARY_HASH, np.uint64)
    chunks = []
    lengths = []
    for text in texts.cast(pa.binary()).to_pylist():
        words = text.lower().split()
        chunks += [
            np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)),
            padding,
        ]
        lengths.append(len(words) + 1)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.concatenate([padding[:1], *chunks]), order
    )
    skipped = np.repeat(np.arange(len(lengths)) * (order - 1), lengths)
    return windows[skipped + np.arange(len(skipped))], sizes_to_offsets(lengths)


def prefix_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the prefix hashes of the n-grams, as one array per prefix length."""
    keys = [np.full(1, ROOT_KEY, np.uint64)]
    for word_hashes in ngrams.T:
        keys.append(combine_hashes(keys[-1], word_hashes))
    return [key.view(np.int64) for key in keys[1:]]


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode keys as integers, returning each row's code and a representative row per code."""
    codes, unique_keys = pd.factorize(keys)
    row_indices = np.empty(len(unique_keys), np.int64)
    row_indices[codes] = np.arange(len(keys))
    return codes, row_indices


@dataclass(frozen=True)
class ShardLayout:
    """The shard count, hot prefix keys (``crown``) and bytes of text a task processes per block."""

    shards: int
    crown: pd.Index
    block_bytes: int = BLOCK_BYTES

    @property
    def shard_type(self) -> np.dtype:
        """The smallest dtype that can hold any shard id."""
        return np.min_scalar_type(self.shards)

    def route(self, keys: list[np.ndarray]) -> np.ndarray:
        """Return each n-gram's shard id, which is arbitrary if all of its prefixes are hot."""
        partition_keys = keys[0].copy()
        hot_rows = np.arange(len(keys[0]))
        for next_keys in (*keys[1:], hot_rows):
            hot_rows = hot_rows[self.crown.get_indexer(partition_keys[hot_rows]) >= 0]
            partition_keys[hot_rows] = next_keys[hot_rows]
        return (partition_keys % self.shards).astype(self.shard_type)


def choose_shard_bytes(corpus_bytes: int) -> int:
    """Return the target bytes of text per shard and per block for a corpus of the given size.

    Every block sends a message to every shard. Both sizes scale with the square root of the corpus
    size (about 110 MB at 100 TB), so that messages do not shrink to single n-grams.
    """
    return max(BLOCK_BYTES, math.isqrt(corpus_bytes * TEXT_BYTES_PER_MESSAGE))


def plan_layout(
    texts: DataFrame, order: int, num_shards: int, block_bytes: int = BLOCK_BYTES
) -> ShardLayout:
    """Find hot prefixes in one pass, at most ``HOT_PREFIXES_PER_SHARD * num_shards`` per length.

    Each block emits the prefixes that reach the frequency threshold locally. The omitted counts sum
    to less than the global threshold, so a prefix at twice the threshold is always found.
    """
    max_prefixes = HOT_PREFIXES_PER_SHARD * num_shards

    def count_frequent_prefixes(batches: Batches) -> Batches:
        for block in iter_blocks(batches, block_bytes=block_bytes):
            ngrams, _ = extract_ngrams(block["text"], order)
            yield pa.record_batch({"key": [ROOT_KEY], "count": [len(ngrams)]})
            for keys in prefix_keys(ngrams):
                keys, counts = np.unique(keys, return_counts=True)
                is_frequent = counts * max_prefixes >= len(ngrams)
                yield pa.record_batch(
                    {"key": keys[is_frequent], "count": counts[is_frequent]}
                )

    partial_counts = map_batches(texts, count_frequent_prefixes, "key long, count long")
    total_counts = partial_counts.groupBy("key").agg(F.sum("count").alias("count"))
    top_prefixes = (
        total_counts.orderBy(desc("count")).limit(max_prefixes * order + 1).toArrow()
    )
    keys = top_prefixes["key"].to_numpy()
    counts = top_prefixes["count"].to_numpy()
    hot_prefixes = np.union1d(
        keys[counts >= counts.max(initial=0) / max_prefixes], ROOT_KEY
    )
    return ShardLayout(num_shards, pd.Index(hot_prefixes), block_bytes)


def build_shard_messages(
    records: np.ndarray, shard_ids: np.ndarray
) -> dict[str, Sequence]:
    """Serialize records into one ``payload`` per destination ``shard``, preserving their order."""
    sort_order = np.argsort(shard_ids, kind="stable")
    records, offsets = records.take(sort_order, axis=0), find_run_offsets(
        shard_ids[sort_order]
    )
    return {
        "shard": shard_ids[sort_order[offsets[:-1]]].astype(np.int64),
        "payload": [
            serialize_records(records[start:stop]) for start, stop in pairwise(offsets)
        ],
    }


def serialize_records(records: np.ndarray) -> bytes:
    """Compress records with zstd, as Spark's shuffle codec compresses repeated hashes poorly."""
    return zstandard.compress(records.tobytes(), level=1)


def deserialize_records(
    payloads: pa.Array, dtype: np.typing.DTypeLike
) -> list[np.ndarray]:
    """Decompress each payload into an array of records."""
    return [
        np.frombuffer(zstandard.decompress(payload), dtype)
        for payload in payloads.to_pylist()
    ]
