"""Null-safe equi-joins that choose a join strategy from the size of the right side.

Every broadcast is guarded by a size check. Larger tables fall back to a shuffle join, with the
feed's hot keys salted so that no single task receives all rows of a skewed key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from labqc.operators.screens import KeyBloomFilter
from labqc.schemas import ROW_ORDER
from labqc.sources.workspace import pin

# Stored tables are compressed, so their threshold is lower than the one for measured row sizes.
BROADCAST_STORED_BYTES = 8 * 1024 * 1024
BROADCAST_MEASURED_BYTES = 32 * 1024 * 1024
# A key with this fraction of the rows is hot. Its salt buckets are small so they hash evenly.
HOT_KEY_FRACTION = 0.005
PARTS_PER_TASK = 64
# A stream's keys are not known in advance, so every key gets this many salt buckets.
STREAM_SALTS = 16
# Columns that identify a row within a key: feed rows have the first, corrections the second.
ROW_ID_COLUMNS = (ROW_ORDER, "stage_id")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping one copy of each key column."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    joined = left.join(right.withColumnsRenamed(key_aliases), conditions, how)
    if how in ("right", "full"):
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in key_aliases.items()}
        )
    return joined.drop(*key_aliases.values())


def join_natural(left: DataFrame, right: DataFrame, how: str = "left") -> DataFrame:
    """Join on every shared column other than ``src_row``."""
    right = right.drop(ROW_ORDER)
    keys = [name for name in left.columns if name in right.columns]
    if not keys:
        raise ValueError("a natural join needs a shared column")
    return join_null_safe(left, right, keys, how)


def join_stored(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast-join a stored table if its files are small, otherwise use :func:`join_derived`."""
    if estimate_size_bytes(lookup) <= BROADCAST_STORED_BYTES:
        return join_null_safe(rows, broadcast(lookup), keys, how)
    return join_derived(rows, lookup, keys, how)


def join_derived(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join a table with few rows per key: broadcast if its measured size is small, else salted.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``. Spark would also detect the size, but only
    after shuffling ``rows``. A salted semi-join applies a Bloom filter before the shuffle.
    """
    other = pin(other)
    if can_broadcast(other):
        return join_null_safe(rows, broadcast(other), keys, how)
    if how == "semi":
        rows = KeyBloomFilter(other.select(*keys)).candidates(rows)
    return join_salted(rows, other, keys, how, salt_by)


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run a sort-merge join, salting each hot key of ``rows`` in proportion to its row count.

    The salt is a hash of ``salt_by``, which defaults to the row id columns, or else all columns.
    """
    num_salts = _salts_per_key(rows, keys)
    # The salt is deterministic, so a recomputed task sends each row to the same partition.
    salt_cols = (
        salt_by
        or [name for name in ROW_ID_COLUMNS if name in rows.columns]
        or rows.columns
    )
    salted = rows.withColumn("_salt", pmod(xxhash64(*salt_cols), num_salts).cast("int"))
    replicated = other.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join_null_safe(salted, replicated.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key occurs in ``keys``, without duplicating them."""
    return join_derived(rows, keys.distinct(), keys.columns, "semi")


def materialize_for_joins(rows: DataFrame) -> DataFrame:
    """Materialize a table for repeated joins on unique keys, with a broadcast hint if it fits."""
    rows = pin(rows)
    return broadcast(rows) if can_broadcast(rows) else rows.hint("merge")


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is based on file sizes."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def can_broadcast(rows: DataFrame) -> bool:
    """Scan all rows and return whether their JSON size is within the broadcast threshold."""
    (size_bytes,) = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (size_bytes or 0) <= BROADCAST_MEASURED_BYTES


def _salts_per_key(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return the salt count per key. A sketch finds hot-key candidates; counts confirm them."""
    if rows.isStreaming:
        return lit(STREAM_SALTS)
    hashes = rows.select(xxhash64(*keys).alias("key_hash"))
    (candidates,) = hashes.freqItems(["key_hash"], HOT_KEY_FRACTION).first()
    candidate_hash = when(col("key_hash").isin(candidates), col("key_hash"))
    counts = dict(hashes.groupBy(candidate_hash).count().collect())
    total_rows = sum(counts.values())
    num_buckets = PARTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    salt_counts = {
        key_hash: min(count, math.ceil(num_buckets * count / total_rows))
        for key_hash, count in counts.items()
        if key_hash is not None and count >= HOT_KEY_FRACTION * total_rows
    }
    if not salt_counts:
        return lit(1)
    salt_map = map_from_arrays(
        lit(list(salt_counts)).cast("array<bigint>"), lit(list(salt_counts.values()))
    )
    return when(
        xxhash64(*keys).isin(*salt_counts), salt_map[xxhash64(*keys)]
    ).otherwise(1)
