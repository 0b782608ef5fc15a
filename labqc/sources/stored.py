"""Incrementally updated Parquet tables that remain readable if a batch fails partway through.

This module never deletes files. :func:`find_unused_folders` lists what a retention job may remove.
"""

import json
import re
import uuid
from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode, pmod, xxhash64

from labqc.operators.joins import join_null_safe, semi_join, materialize_for_joins
from labqc.session import settings_applied
from labqc.sources.storage import Storage, save_replacing
from labqc.sources.workspace import pin

ROWS_PER_BUCKET = 250_000
# One open writer per partition lets a task skip the pre-write sort, which would spill to disk.
UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "48"}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty and can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class BatchLog:
    """A log stored as one folder per batch id. Rewriting a batch overwrites its folder."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write one batch and return a DataFrame backed by the written files."""
        folder = f"{self.path}/batch={batch_id}"
        save_replacing(self.spark, rows.write.format("parquet"), folder)
        return _read_folders(self.spark, self.schema, [folder])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally limited to batch ids below ``before``."""
        storage = Storage(self.spark)
        batch_ids = sorted(
            int(name.removeprefix("batch=")) for name in storage.names(self.path)
        )
        folders = [
            f"{self.path}/batch={n}" for n in batch_ids if before is None or n < before
        ]
        # Batches are written sequentially, so only the last can be incomplete.
        if folders and not storage.is_complete(folders[-1]):
            folders.pop()
        return _read_folders(self.spark, self.schema, folders)


class _Segment(NamedTuple):
    """A :class:`KeyedLog` segment covering batches ``first`` through ``last``, inclusive."""

    first: int
    last: int
    rows: int

    @property
    def folder(self) -> str:
        return f"runs/{self.first}-{self.last}-{self.rows}"


@dataclass(frozen=True)
class KeyedLog:
    """A log of batches numbered from 0, optimized for selective lookups by ``keys``.

    Each batch writes a *segment*, compacting the latest segments into it while they are at most
    twice its size. The segment count and write amplification therefore grow logarithmically with
    the row count. Segments are hash-partitioned by key into buckets of a fixed target size, so a
    lookup reads only the matching buckets.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write one batch unless it is already committed, and return the checkpointed ``rows``."""
        rows = pin(rows)
        segments = _list_segments(Storage(self.spark), self.path)
        if batch_id in segments:
            return rows
        new_segment = _Segment(batch_id, batch_id, rows.count())
        merged_df = rows
        for seg in _iter_segments_before(segments, batch_id):
            if seg.rows > 2 * new_segment.rows:
                break
            new_segment = _Segment(seg.first, batch_id, seg.rows + new_segment.rows)
            merged_df = merged_df.unionByName(self._read(self._buckets([seg])))
        bucket = self._bucket(1 << (new_segment.rows // ROWS_PER_BUCKET).bit_length())
        bucketed_df = merged_df.withColumn("bucket", bucket).hint("rebalance", "bucket")
        writer = bucketed_df.write.format("parquet").partitionBy("bucket")
        save_replacing(self.spark, writer, f"{self.path}/{new_segment.folder}")
        return rows

    def look_up(self, lookup_df: DataFrame, before: int) -> DataFrame:
        """Return the rows whose keys appear in ``lookup_df``, from batch ids below ``before``."""
        segments = _iter_segments_before(
            _list_segments(Storage(self.spark), self.path), before
        )
        buckets = self._buckets(segments)
        keys_df = lookup_df.select(*self.keys)
        bucket_counts = {1 << bucket.bit_length() - 1 for _, bucket in buckets}
        if not bucket_counts:
            return create_empty_df(self.spark, self.schema)
        bucket_df = keys_df.select(
            explode(array(*map(self._bucket, bucket_counts)))
        ).distinct()
        bucket_ids = {bucket for (bucket,) in bucket_df.collect()}
        return semi_join(
            self._read([pair for pair in buckets if pair[1] in bucket_ids]), keys_df
        )

    def _bucket(self, count: int) -> Column:
        """Hash the keys to a bucket id in ``[count, 2 * count)``; ``count`` is a power of two."""
        return count + pmod(xxhash64(*self.keys), count)

    def _buckets(self, segs: Iterable[_Segment]) -> list[tuple[_Segment, int]]:
        storage = Storage(self.spark)
        names = (
            (seg, name)
            for seg in segs
            for name in storage.names(f"{self.path}/{seg.folder}")
        )
        return [(seg, int(name.removeprefix("bucket="))) for seg, name in names]

    def _read(self, buckets: Sequence[tuple[_Segment, int]]) -> DataFrame:
        folders = [
            f"{self.path}/{seg.folder}/bucket={bucket}" for seg, bucket in buckets
        ]
        return _read_folders(self.spark, self.schema, folders)


@dataclass(frozen=True)
class VersionedTable:
    """A partitioned table in which each batch atomically overwrites a set of partitions.

    A batch writes its rows to a new folder, then commits an index file that maps each partition to
    its folder. Readers see the previous version until that file exists. Batches that are already
    committed are skipped, so replays after a restart are idempotent.

    ``partition`` must evaluate to a short, non-null, low-cardinality string, such as a month.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    partition: Column

    def version(self) -> int:
        """Return the last committed batch id, or -1 if there is none."""
        return _get_latest_version(Storage(self.spark), self.path)

    def folders(self) -> dict[str, str]:
        """Map each partition to its current folder, relative to the table path."""
        return _get_current_folders(Storage(self.spark), self.path)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current version, optionally limited to ``partitions``."""
        folders = [
            f"{self.path}/{folder}"
            for partition, folder in self.folders().items()
            if partitions is None or partition in partitions
        ]
        return _read_folders(self.spark, self.schema, folders)

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values of ``rows``."""
        return {row[0] for row in rows.select(self.partition).distinct().collect()}

    def replace(
        self,
        batch_id: int,
        partitions: Collection[str],
        rows: DataFrame,
        regroup: bool = True,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, dropping any partitions left empty.

        ``regroup`` rebalances the rows into a few evenly sized files. Disable it for large inputs
        that are already roughly clustered by partition.
        """
        if batch_id <= self.version():
            return
        storage = Storage(self.spark)
        folder = f"data/{batch_id}-{uuid.uuid4().hex}"
        rows = rows.withColumn("part", self.partition)
        rows = rows.hint("rebalance", "part") if regroup else rows
        with settings_applied(
            rows.sparkSession, {} if regroup else UNSORTED_WRITE_CONF
        ):
            rows.write.partitionBy("part").parquet(f"{self.path}/{folder}")
        index = {
            key: path for key, path in self.folders().items() if key not in partitions
        }
        for name in storage.names(f"{self.path}/{folder}"):
            index[name.removeprefix("part=")] = f"{folder}/{name}"
        storage.write_text(
            _index_path(self.path, batch_id), json.dumps(index, indent=1)
        )

    def upsert(
        self,
        batch_id: int,
        rows: DataFrame,
        keys: Sequence[str],
        moved_from: Collection[str] = (),
    ) -> set[str]:
        """Upsert ``rows`` by ``keys`` and return the affected partitions.

        Only the affected partitions are read and rewritten. If keys can move between partitions,
        pass their previous partitions as ``moved_from``.
        """
        rows = materialize_for_joins(rows)
        keys_df = rows.select(*keys)
        partitions = self.partitions_of(rows) | set(moved_from)
        unchanged_df = join_null_safe(self.read(partitions), keys_df, keys, "anti")
        self.replace(batch_id, partitions, unchanged_df.unionByName(rows))
        return partitions


def find_unused_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List the folders no longer referenced by a table, log or archived report.

    Folders needed by a batch that is in progress or may be replayed are excluded.
    """
    storage = Storage(spark)
    version = _get_latest_version(storage, table_path)
    current_folders = set(_get_current_folders(storage, table_path).values())
    data_folders = (
        f"data/{batch}/{partition}"
        for batch in storage.names(f"{table_path}/data")
        if version >= 0 and int(batch.partition("-")[0]) <= version
        for partition in storage.names(f"{table_path}/data/{batch}")
    )
    segments = _list_segments(storage, table_path)
    latest = max(segments, default=0)
    live = {
        *_iter_segments_before(segments, latest),
        *_iter_segments_before(segments, latest + 1),
    }
    unused = [folder for folder in data_folders if folder not in current_folders]
    unused += [seg.folder for seg in segments.values() if seg not in live]
    return [
        *(f"{table_path}/{folder}" for folder in unused),
        *storage.superseded(table_path),
    ]


def _list_segments(storage: Storage, log_path: str) -> dict[int, _Segment]:
    """Return all segments of a log, keyed by their last batch id."""
    names = filter(
        re.compile(r"\d+-\d+-\d+").fullmatch, storage.names(f"{log_path}/runs")
    )
    return {
        seg.last: seg
        for seg in (_Segment(*map(int, name.split("-"))) for name in names)
    }


def _iter_segments_before(
    segments: dict[int, _Segment], batch_id: int
) -> Iterator[_Segment]:
    """Yield non-overlapping segments covering all batches before ``batch_id``, newest first."""
    for last_batch_id in sorted(segments, reverse=True):
        if last_batch_id < batch_id:
            yield segments[last_batch_id]
            batch_id = segments[last_batch_id].first


def _index_path(table_path: str, version: int) -> str:
    return f"{table_path}/versions/{version}.json"


def _get_latest_version(storage: Storage, table_path: str) -> int:
    names = storage.names(f"{table_path}/versions")
    return max((int(name.removesuffix(".json")) for name in names), default=-1)


def _get_current_folders(storage: Storage, table_path: str) -> dict[str, str]:
    version = _get_latest_version(storage, table_path)
    return (
        json.loads(storage.read_text(_index_path(table_path, version)))
        if version >= 0
        else {}
    )


def _read_folders(
    spark: SparkSession, schema: str, folders: Sequence[str]
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else create_empty_df(spark, schema)
    )
