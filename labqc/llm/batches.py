"""Helpers for running NumPy code over a DataFrame's Arrow batches in size-bounded blocks."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

import labqc
from labqc.llm import files
from labqc.sources.workspace import resolve_output_dir

BLOCK_BYTES = 4 * 1024 * 1024
# Per-row overhead added to the text size, so that blocks of empty texts are also bounded.
ROW_BYTES = 32

Batches = Iterable[pa.RecordBatch]

_contexts_with_library = weakref.WeakSet()


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors, in case it is installed only on the driver."""
    package_dir = Path(labqc.__file__).parent
    # If the library was loaded from an archive, it was already submitted with the application.
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    uri = f"{files.qualified(spark, resolve_output_dir(spark))}/labqc-{uuid.uuid4().hex}.zip"
    files.write(uri, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(uri)
    _contexts_with_library.add(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | pa.Schema
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this library to the executors."""
    distribute_library(df.sparkSession)
    if isinstance(schema, pa.Schema):
        schema = from_arrow_schema(schema)
    return df.mapInArrow(func, schema)


def iter_blocks(
    batches: Batches, column: str = "text", block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks whose ``column`` size exceeds ``block_bytes`` by at most one row.

    Block boundaries depend only on the sequence of rows, not on Spark's batch boundaries.
    """

    def iter_block_slices() -> Iterator[tuple[int, pa.RecordBatch]]:
        total_bytes = 0
        for batch in batches:
            offsets = total_bytes + sizes_to_offsets(
                pc.binary_length(batch[column]).to_numpy() + ROW_BYTES
            )
            block_ids = offsets[:-1] // block_bytes
            total_bytes = offsets[-1]
            for start, stop in pairwise(find_run_offsets(block_ids)):
                yield block_ids[start], batch.slice(start, stop - start)

    for _, slices in groupby(iter_block_slices(), itemgetter(0)):
        yield pa.concat_batches([batch_slice for _, batch_slice in slices])


def iter_groups(batches: Batches, column: str) -> Iterator[tuple[int, Batches]]:
    """Group rows into ``(key, batches)`` pairs. Input must be sorted by the integer ``column``."""

    def iter_slices() -> Batches:
        for batch in batches:
            for start, stop in pairwise(find_run_offsets(batch[column].to_numpy())):
                yield batch.slice(start, stop - start)

    return groupby(iter_slices(), lambda batch_slice: batch_slice[column][0].as_py())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive ranges to start offsets, plus the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, plus the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concatenate_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing ``values`` between consecutive ``offsets``."""
    values = np.ascontiguousarray(values)
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(
    array: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string array. Inverse of ``to_binary_array``."""
    offsets = (
        sizes_to_offsets(pc.binary_length(array).to_numpy()) // np.dtype(dtype).itemsize
    )
    if offsets[-1] == 0:
        return np.empty(0, dtype), offsets
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    start_byte = np.frombuffer(offsets_buffer, np.int64)[array.offset]
    return np.frombuffer(data_buffer, dtype, offsets[-1], start_byte), offsets


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix one more value into each 64-bit sequence hash."""
    # The multipliers come from the SplitMix64 generator.
    mixed = hashes * np.uint64(0xBF58476D1CE4E5B9) + values
    mixed *= np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))
