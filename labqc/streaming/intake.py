"""Streaming ingestion of laboratory data: staged wells and delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    split_part,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from labqc import schemas
from labqc.functions.dates import month_partition, month_start
from labqc.functions.rates import sample_failed, well_failed
from labqc.operators.joins import join_derived
from labqc.operators.totals import counts, union_labelled
from labqc.plans.corrections.merge import QUARANTINE_SCHEMA
from labqc.plans.corrections.staging import (
    get_invalid_wells,
    load_order,
    get_valid_wells,
)
from labqc.schemas import FEED_COLUMNS, WELL_COLUMNS, ddl
from labqc.sources.deliveries import (
    STATUS_ACCEPTED,
    content_digest,
    parse_feed_records,
    inspect_headers,
)
from labqc.sources.stored import BatchLog, KeyedLog, VersionedTable
from labqc.sources.tasks import map_concurrently
from labqc.sources.workspace import pin
from labqc.streaming.job import FILES_PER_BATCH, StreamJob

STATUS_DUPLICATE = "repeated"

_WELL_KEY = ["test_record_id"]
_CONTENT_KEY = ["table_name", "digest"]
_CONTENTS_SCHEMA = "table_name string, digest string"
_VERSIONS_SCHEMA = f"stage_id bigint, loaded_at timestamp_ntz, {ddl(WELL_COLUMNS)}"
_LATEST_SCHEMA = (
    f"stage_id bigint, loaded_at timestamp_ntz, versions bigint, {ddl(WELL_COLUMNS)}"
)
_RECEIPTS_SCHEMA = "file_id bigint, table_name string, digest string, status string, missing_columns array<string>"


class StagedWellStream(StreamJob):
    """Maintains the latest version of each staged well and quarantines invalid rows.

    Every valid version is logged, and each batch recomputes its wells from that history, so
    duplicates and late-arriving older versions never overwrite the latest one. Spark's streaming
    deduplication is avoided because it shuffles all duplicates of a row to a single task.
    """

    source_table = schemas.STAGED_WELLS

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._latest = VersionedTable(
            spark, f"{folder}/latest", _LATEST_SCHEMA, month_partition()
        )
        self._versions = KeyedLog(
            spark, f"{folder}/well_versions", _VERSIONS_SCHEMA, _WELL_KEY
        )
        self._quarantine = BatchLog(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._add_batch)

    def result(self) -> DataFrame:
        return self._latest.read()

    def quarantined(self) -> DataFrame:
        """Return the distinct invalid rows with their raw values and ``status``."""
        return self._quarantine.read().distinct()

    def _add_batch(self, staged_df: DataFrame, batch_id: int) -> None:
        self._quarantine.write(batch_id, get_invalid_wells(staged_df))
        batch_df = self._versions.write(batch_id, get_valid_wells(staged_df).distinct())
        history_df = self._versions.look_up(batch_df, before=batch_id)
        versions_df = pin(history_df.unionByName(batch_df).distinct())
        version = struct(*batch_df.drop(*_WELL_KEY).columns)
        latest_df = (
            versions_df.groupBy(*_WELL_KEY)
            .agg(
                max_by(version, load_order()).alias("winner"),
                count("*").alias("versions"),
            )
            .select(*_WELL_KEY, "versions", "winner.*")
        )
        # A well is stored under the month of one of its versions, so other partitions are pruned.
        self._latest.upsert(
            batch_id, latest_df, _WELL_KEY, self._latest.partitions_of(versions_df)
        )


class DeliveryStream(StreamJob):
    """Appends delivered records to their feed tables, deduplicating files by content.

    Each file gets a receipt recording whether it was loaded or why it was rejected. A log of loaded
    content digests detects duplicate files no matter how late they arrive.
    """

    source_table = schemas.DELIVERIES

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.receipts = BatchLog(spark, f"{folder}/receipts", _RECEIPTS_SCHEMA)
        self._loaded = KeyedLog(
            spark, f"{folder}/loaded", _CONTENTS_SCHEMA, _CONTENT_KEY
        )
        self.feeds = {
            table: BatchLog(
                spark,
                f"{folder}/{table}",
                f"file_id bigint, record_no bigint, {ddl(columns)}",
            )
            for table, columns in FEED_COLUMNS.items()
        }

    def watch_files(
        self, landing_dir: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Stream files matching ``<landing_dir>/<feed>/*.csv``, one row per file.

        A file's id is the ``xxhash64`` of its URI. Files must be moved into place atomically, and
        file names must never be reused.
        """
        reader = self.spark.readStream.options(maxFilesPerTrigger=files_per_batch)
        path = col("_metadata.file_path")
        return reader.text(f"{landing_dir}/*/*.csv", wholetext=True).select(
            xxhash64(path).alias("file_id"),
            split_part(path, lit("/"), lit(-2)).alias("table_name"),
            col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("delivered_at"),
            col("value").alias("content"),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._load_batch)

    def result(self) -> DataFrame:
        """Count the loaded files, records and failures per feed, country and month."""
        is_failed = {
            schemas.PLATE_FEED: well_failed(),
            schemas.SAMPLE_FEED: sample_failed(),
        }
        count_exprs = [
            count_distinct("file_id").alias("files"),
            count("*").alias("records"),
        ]
        summaries = {
            table: log.read()
            .groupBy("country_code", month_start())
            .agg(*count_exprs, *counts(failed=is_failed[table]))
            for table, log in self.feeds.items()
        }
        return union_labelled("table_name", **summaries)

    def _load_batch(self, files_df: DataFrame, batch_id: int) -> None:
        receipts_df = pin(self._receipts_for(files_df, batch_id))
        accepted_df = receipts_df.filter(col("status") == STATUS_ACCEPTED)
        new_files_df = join_derived(
            files_df, accepted_df.select("file_id"), ["file_id"], "semi"
        )

        def append_to_feed(table: str) -> None:
            self.feeds[table].write(batch_id, parse_feed_records(new_files_df, table))

        map_concurrently(self.spark, append_to_feed, self.feeds)
        self.receipts.write(batch_id, receipts_df)
        self._loaded.write(batch_id, accepted_df.select(*_CONTENT_KEY))

    def _receipts_for(self, files_df: DataFrame, batch_id: int) -> DataFrame:
        """Assign each file a status, marking later copies of a valid file as duplicates."""
        is_valid = col("status") == STATUS_ACCEPTED
        status_df = inspect_headers(files_df)
        batch_df = pin(
            status_df.select(
                "file_id", "table_name", content_digest(), "status", "missing_columns"
            )
        )
        loaded_df = self._loaded.look_up(batch_df, before=batch_id)
        first_seen_df = (
            batch_df.filter(is_valid)
            .groupBy(*_CONTENT_KEY)
            .agg(F.min("file_id").alias("file_id"))
            .join(loaded_df, _CONTENT_KEY, "anti")
            .select("file_id", lit(True).alias("is_first"))
        )
        status = when(is_valid & col("is_first").isNull(), STATUS_DUPLICATE)
        flagged_df = batch_df.join(first_seen_df, "file_id", "left")
        return flagged_df.withColumn("status", status.otherwise(col("status"))).drop(
            "is_first"
        )
