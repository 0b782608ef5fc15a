"""Store a corpus as flat files of token ids that a training job can memory-map.

A directory holds shards in ascending ``doc_id`` order. Each shard has three little-endian files:

* ``<name>.bin``: the token ids, as uint16 if the vocabulary fits, otherwise uint32.
* ``<name>.idx``: the uint64 token offset of each document, followed by the total token count.
* ``<name>.doc``: each document's 64-bit id, and a flag byte that is 1 if the id is null.

The Parquet table ``manifest`` is written last. It lists each shard with its ``base``, the token
count of all preceding shards, so a document starts at its shard's base plus its offset.
"""

from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from labqc.errors import InputError
from labqc.llm import files
from labqc.llm.batches import (
    Batches,
    iter_blocks,
    map_batches,
    sizes_to_offsets,
    find_run_offsets,
    to_binary_array,
)
from labqc.llm.documents import texts
from labqc.llm.encoding import Encoder, broadcast_encoder
from labqc.operators.ordering import running_sum
from labqc.schemas import ROW_ORDER
from labqc.sources.storage import Storage
from labqc.sources.workspace import pin

SHARD_TOKENS = 32 * 1024 * 1024
TOKENS_PER_BATCH = 2 * 1024 * 1024
DOC_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("missing", "?")])


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, write to ``output_dir`` and return the manifest.

    The texts are range-partitioned by ``doc_id`` in a single shuffle. Each task writes its
    partition as shards of about ``shard_tokens`` tokens. Base offsets are the prefix sums of the
    shard sizes.

    A null or empty text encodes to just ``eos_id``, and long texts are never split or truncated.
    All rows are written, including duplicates. Rows with the same id are ordered by a hash of their
    text, and null ids sort last. Empty input produces an empty manifest, and extra columns are
    ignored. Raises ``InputError`` if the directory already has a manifest.
    """
    spark = docs.sparkSession
    root = files.qualified(spark, output_dir)
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    if Storage(spark).exists(f"{root}/manifest"):
        raise InputError(f"{output_dir} already holds token files")

    def write_partition(batches: Batches) -> Batches:
        partition_id = TaskContext.get().partitionId()
        blocks = iter_blocks(batches)
        for shard_index, first_block in enumerate(blocks):
            name = files.unique_attempt_name(
                f"shard-{partition_id:06d}-{shard_index:04d}"
            )
            remaining = chain([first_block], blocks)
            stats = _write_shard(
                f"{root}/{name}", remaining, get_encoder(), eos_id, shard_tokens
            )
            entry = {ROW_ORDER: partition_id << 16 | shard_index, "name": name, **stats}
            yield pa.RecordBatch.from_pylist([entry])

    sort_keys = [col("doc_id").asc_nulls_last(), xxhash64("text")]
    sorted_docs = (
        texts(docs).repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    )
    schema = f"{ROW_ORDER} long, name string, id_bytes long, n_docs long, n_tokens long"
    shards = running_sum(
        pin(map_batches(sorted_docs, write_partition, schema)), "end", "n_tokens"
    )
    manifest = shards.withColumn("base", col("end") - col("n_tokens")).drop(
        ROW_ORDER, "end"
    )
    manifest.write.parquet(f"{root}/manifest")
    return spark.read.parquet(f"{root}/manifest")


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian uint32 values, regardless of their width on disk.
    """
    root = files.qualified(spark, input_dir)

    def read_shards(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from TokenShard(f"{root}/{entry['name']}", entry["id_bytes"]).rows(
                entry["base"]
            )

    manifest = spark.read.parquet(f"{root}/manifest")
    shards = manifest.repartitionByRange(max(1, manifest.count()), "base")
    return map_batches(
        shards, read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for one shard, identified by its URI without the file extension."""

    def __init__(self, uri_prefix: str, id_bytes: int):
        self._ids = np.frombuffer(
            files.read_buffer(f"{uri_prefix}.bin"), f"<u{id_bytes}"
        )
        self._offsets = np.frombuffer(files.read_buffer(f"{uri_prefix}.idx"), "<i8")
        self._docs = np.frombuffer(
            files.read_buffer(f"{uri_prefix}.doc"), DOC_ENTRY_DTYPE
        )

    def __len__(self) -> int:
        return len(self._docs)

    def __getitem__(self, place: int) -> np.ndarray:
        """Return a zero-copy view of the token ids of the document at index ``place``."""
        return self._ids[self._offsets[:-1][place] : self._offsets[1:][place]]

    def rows(self, base_offset: int) -> Batches:
        """Yield all documents as record batches with the ``read_token_files`` schema."""
        for start, stop in pairwise(
            find_run_offsets(self._offsets[:-1] // TOKENS_PER_BATCH)
        ):
            docs = self._docs[start:stop]
            offsets = self._offsets[start : stop + 1]
            token_ids = self._ids[offsets[0] : offsets[-1]].astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        docs["doc_id"].copy(), mask=docs["missing"].copy()
                    ),
                    "start": base_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets - offsets[0]),
                }
            )


def _write_shard(
    uri_prefix: str,
    blocks: Iterator[pa.RecordBatch],
    encoder: Encoder,
    eos_id: int,
    shard_tokens: int,
) -> dict[str, int]:
    """Write blocks until the shard is full or the input is exhausted, and return its size stats."""
    lengths, n_tokens = [], 0
    with files.create(f"{uri_prefix}.bin") as token_file, files.create(
        f"{uri_prefix}.doc"
    ) as doc_file:
        for block in blocks:
            token_ids, offsets = encoder.encode(block["text"], eos_id)
            docs = np.empty(len(block), DOC_ENTRY_DTYPE)
            docs["doc_id"] = block["doc_id"].fill_null(0)
            docs["missing"] = block["doc_id"].is_null()
            token_file.write(token_ids.tobytes())
            doc_file.write(docs.tobytes())
            lengths.append(np.diff(offsets))
            n_tokens += len(token_ids)
            if n_tokens >= shard_tokens:
                break
    offsets = sizes_to_offsets(np.concatenate(lengths))
    files.write(f"{uri_prefix}.idx", offsets.astype("<u8").tobytes())
    return {
        "id_bytes": encoder.dtype.itemsize,
        "n_docs": len(offsets) - 1,
        "n_tokens": n_tokens,
    }
