"""Upsert staged wells into the stored plate feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from labqc.functions.dates import month_partition
from labqc.operators.joins import estimate_size_bytes, can_broadcast, join_derived
from labqc.operators.screens import KeyBloomFilter
from labqc.plans.corrections.staging import (
    get_invalid_wells,
    get_latest_wells,
    load_order,
    get_valid_wells,
)
from labqc.schemas import PLATE_FEED, ROW_ORDER, STAGED_WELLS, WELL_COLUMNS, table_ddl
from labqc.sources.stored import BatchLog, VersionedTable
from labqc.sources.tables import Tables
from labqc.sources.workspace import pin, resolve_output_dir

QUARANTINE_SCHEMA = f"{table_ddl(STAGED_WELLS)}, status string"
PENDING = "pending"
# Month partitions up to this size are cheap to shuffle and need only one file.
SMALL_MONTH_BYTES = 4 * 1024 * 1024
_STORED_FEED_SCHEMA = f"{table_ddl(PLATE_FEED)}, stage_id bigint, loaded_at timestamp_ntz, is_pending boolean"


def get_effective_changes(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return the corrections that are newer than any stored row with the same id.

    Each gets the ``src_row`` of the first row it replaces, or null for a new id. The result depends
    only on min and max aggregates, so merging is idempotent and independent of the order in which
    loads are applied.
    """
    existing = (
        KeyBloomFilter(corrections.select("test_record_id"))
        .candidates(stored)
        .groupBy("test_record_id")
        .agg(
            F.min(ROW_ORDER).alias(ROW_ORDER), F.max(load_order()).alias("stored_order")
        )
    )
    return (
        corrections.join(existing, "test_record_id", "left")
        .filter(col("stored_order").isNull() | (load_order() > col("stored_order")))
        .drop("stored_order")
    )


class StoredFeed:
    """Merge-on-read plate feed, partitioned by month, with a partition for pending corrections.

    Even a small load affects nearly every month, so a merge writes only the pending partition.
    Readers apply the pending corrections using a broadcast anti join on their ids. Once the ids are
    too large to broadcast, the corrections are compacted into the month partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        partition = when(col("is_pending"), PENDING).otherwise(month_partition())
        self.table = VersionedTable(
            spark, f"{folder}/wells", _STORED_FEED_SCHEMA, partition
        )
        self._quarantine = BatchLog(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)

    def initialise(self, wells: DataFrame) -> None:
        """Write the initial feed, unless an earlier run has already done so."""
        self.table.replace(
            0, (), _with_pending_flag(wells, is_pending=False), regroup=False
        )

    def merge(self, staged: DataFrame) -> None:
        """Atomically merge one load and quarantine its invalid rows."""
        batch_id = self.table.version() + 1
        self._quarantine.write(batch_id, get_invalid_wells(staged))
        changes = get_effective_changes(
            self.table.read(), pin(get_latest_wells(get_valid_wells(staged)))
        )
        pending = self.table.read([PENDING]).unionByName(
            _with_pending_flag(changes, is_pending=True)
        )
        self.table.replace(
            batch_id, [PENDING], get_latest_wells(pending), regroup=False
        )
        if not can_broadcast(self.table.read([PENDING]).select("test_record_id")):
            self.compact()

    def compact(self) -> None:
        """Compact pending corrections into the affected month partitions. Reads are unchanged.

        Only the corrections, the rows they may replace and the small partitions are shuffled. All
        other rows are written by the tasks that read them.
        """
        read = self.table.read
        bloom_filter = KeyBloomFilter(read([PENDING]).select("test_record_id"))
        months = self.table.partitions_of(
            _with_pending_flag(bloom_filter.candidates(read()), is_pending=False)
        )
        large_months = {
            month
            for month in months
            if estimate_size_bytes(read([month])) > SMALL_MONTH_BYTES
        }
        merged = self._corrected(
            bloom_filter.candidates(read(large_months)).unionByName(
                read(months - large_months)
            )
        )
        rebalanced = (
            merged.withColumn("month", month_partition())
            .hint("rebalance", "month")
            .drop("month")
        )
        rows = _with_pending_flag(
            bloom_filter.others(read(large_months)).unionByName(rebalanced),
            is_pending=False,
        )
        self.table.replace(
            self.table.version() + 1, [*months, PENDING], rows, regroup=False
        )

    def read(self) -> DataFrame:
        """Return the current feed. ``merge_action`` marks each row as kept, updated or inserted."""
        action = (
            when(col("stage_id").isNull(), "kept")
            .when(col(ROW_ORDER).isNull(), "inserted")
            .otherwise("updated")
        )
        rows = self._corrected(self.table.read(self.table.folders().keys() - {PENDING}))
        return rows.select(
            ROW_ORDER, "stage_id", action.alias("merge_action"), *WELL_COLUMNS
        )

    def quarantined(self) -> DataFrame:
        """Return the deduplicated invalid rows from all loads, with the reason in ``status``."""
        return self._quarantine.read().distinct()

    def _corrected(self, rows: DataFrame) -> DataFrame:
        pending = self.table.read([PENDING])
        pending_ids = pending.select("test_record_id")
        return join_derived(rows, pending_ids, pending_ids.columns, "anti").unionByName(
            pending
        )


def _with_pending_flag(rows: DataFrame, is_pending: bool) -> DataFrame:
    return rows.withColumn("is_pending", lit(is_pending))


def merge_staged_wells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected wells from the staging area into the stored plate feed."""
    tables = Tables(spark, data_dir)
    feed = StoredFeed(spark, f"{resolve_output_dir(spark, output_dir)}/merged_feed")
    feed.initialise(tables.wells)
    feed.merge(tables.staged)
    return feed.read()
