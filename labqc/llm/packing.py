"""Pack documents into fixed-length training sequences with little padding."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    struct,
    xxhash64,
)

from labqc.llm.batches import (
    Batches,
    iter_blocks,
    concatenate_ranges,
    iter_groups,
    map_batches,
    sizes_to_offsets,
    to_binary_array,
)
from labqc.llm.documents import count_text_bytes, texts
from labqc.llm.encoding import broadcast_encoder
from labqc.operators.joins import shuffle_partitions

SEQUENCE_TOKENS = 1024
LANE_BYTES = 8 * 1024 * 1024
# A sequence id stores its lane (hash bucket) in the high bits, and its index within that lane in
# this many low bits.
LANE_SHIFT = 32
PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    lane_bytes: int = LANE_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and pack it into sequences of ``capacity`` tokens.

    Returns one row per chunk: its ``start`` and ``length`` in a document of ``doc_tokens`` tokens,
    its ``sequence_id``, its ``offset`` in that sequence, and its ``ids`` as little-endian uint32.
    A document is split only if it exceeds ``capacity``: it then fills whole sequences, and the
    remainder is packed like a short document.

    Documents are hashed into buckets (lanes) of about ``lane_bytes`` of text. Each lane is streamed
    through one ``SumOfSquaresPacker`` block by block, longest chunks first within a block, so that
    short chunks fill the remaining space. The result is deterministic regardless of input
    partitioning or task retries. Larger lanes need less padding.

    A null or empty text encodes to just ``eos_id``. All rows are packed, including duplicates and
    rows with a null id. Empty input produces no rows, and extra columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)
    num_lanes = max(1, math.ceil(count_text_bytes(docs) / lane_bytes))

    def pack_lanes(batches: Batches) -> Batches:
        for lane, lane_batches in iter_groups(batches, "lane"):
            packer = SumOfSquaresPacker(capacity, first_window=lane << LANE_SHIFT)
            for block in iter_blocks(lane_batches):
                yield _pack_pieces(
                    block["doc_id"],
                    *get_encoder().encode(block["text"], eos_id),
                    packer
                )

    bucketed = texts(docs).withColumn(
        "lane", pmod(xxhash64("doc_id", "text"), num_lanes).cast("int")
    )
    num_partitions = min(num_lanes, shuffle_partitions(docs.sparkSession))
    sorted_docs = bucketed.repartitionById(num_partitions, "lane").sortWithinPartitions(
        "lane", "doc_id", "text"
    )
    return map_batches(sorted_docs, pack_lanes, PIECES_SCHEMA)


def assemble_sequences(
    chunks: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks of each sequence into ``ids``, padded to ``capacity``.

    ``n_tokens`` is the token count excluding padding. ``offsets`` and ``doc_ids`` describe the
    chunks, for building attention masks.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, chunk: concat(acc, chunk))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        col("pieces.doc_id").alias("doc_ids"),
        rpad(token_ids, 4 * capacity, lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


class SumOfSquaresPacker:
    """Online bin packer from Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).

    Tracks the number of partially filled bins (context windows) at each fill level. An item is
    assigned to the level that minimizes the sum of squared counts, with ties going to the fullest
    level. This keeps gaps of every size available, so most items fill a bin exactly.
    """

    def __init__(self, capacity: int, first_window: int = 0):
        self.capacity = capacity
        self._next_window = first_window
        self._counts = np.zeros(capacity + 1, np.int64)
        self._windows: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item of at most ``capacity`` to a window; return the window id and offset."""
        level = self._best_level(size) if size < self.capacity else 0
        if level:
            window_id = self._windows[level].pop()
            self._counts[level] -= 1
        else:
            window_id = self._next_window
            self._next_window += 1
        if level + size < self.capacity:
            self._windows[level + size].append(window_id)
            self._counts[level + size] += 1
        return window_id, level

    def _best_level(self, size: int) -> int:
        source_counts = self._counts[:-size]
        target_counts = self._counts[size:]
        cost_delta = 2 * (target_counts - source_counts) + 2
        # Empty and full windows do not contribute to the sum of squares.
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        candidate_levels = np.append(np.flatnonzero(source_counts)[::-1], 0)
        return int(candidate_levels[cost_delta[candidate_levels].argmin()])


def _pack_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_offsets: np.ndarray,
    packer: SumOfSquaresPacker,
) -> pa.RecordBatch:
    doc_lengths = np.diff(doc_offsets)
    chunk_counts = -(-doc_lengths // packer.capacity)
    doc_indices = np.arange(len(doc_lengths)).repeat(chunk_counts)
    starts = (
        concatenate_ranges(np.zeros_like(chunk_counts), chunk_counts) * packer.capacity
    )
    lengths = np.minimum(doc_lengths[doc_indices] - starts, packer.capacity)
    sequence_ids = np.empty_like(lengths)
    sequence_offsets = np.empty_like(lengths)
    for i in np.argsort(-lengths, kind="stable"):
        sequence_ids[i], sequence_offsets[i] = packer.place(int(lengths[i]))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "sequence_id": sequence_ids,
            "offset": sequence_offsets,
            "ids": to_binary_array(token_ids.astype("<u4"), sizes_to_offsets(lengths)),
        }
    )
