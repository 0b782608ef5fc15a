"""The rates report as an incrementally updated table, partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from labqc.functions.dates import UNDATED_PARTITION
from labqc.plans.reports.plate_rates import RATE_KEYS, PlateTallies
from labqc.schemas import ddl
from labqc.sources.stored import BatchLog, VersionedTable
from labqc.sources.tasks import map_concurrently
from labqc.sources.workspace import pin

_MONTHLY_SCHEMA = "test_month_year string, plates bigint"
_MEASURES = {"plates_affected": "bigint", "plates": "bigint", "percentage": "double"}
_REPORT_SCHEMA = ddl({**dict.fromkeys(RATE_KEYS, "string"), **_MEASURES})


class StoredRates:
    """The materialized rates report, with a per-batch log of monthly plate count deltas.

    The log is needed because a month without errors has plates but no report row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        partition_key = coalesce("test_month_year", lit(UNDATED_PARTITION))
        self.table = VersionedTable(
            spark, f"{folder}/report", _REPORT_SCHEMA, partition_key
        )
        self._monthly_changes = BatchLog(
            spark, f"{folder}/monthly_plates", _MONTHLY_SCHEMA
        )

    def add(self, batch_id: int, delta: PlateTallies) -> None:
        """Apply ``delta`` to the report, overwriting only the month partitions it affects."""
        if batch_id <= self.table.version():
            return
        affected, monthly = map_concurrently(
            self.table.spark, pin, [delta.affected, delta.monthly]
        )
        changed_months = self.table.partitions_of(
            affected.unionByName(monthly, allowMissingColumns=True)
        )
        stored_counts = PlateTallies(
            self.table.read(changed_months).select(*affected.columns),
            self._monthly_changes.read(before=batch_id),
        )
        self._monthly_changes.write(batch_id, monthly)
        self.table.replace(
            batch_id,
            changed_months,
            stored_counts.plus(PlateTallies(affected, monthly)).rates(),
        )

    def read(self) -> DataFrame:
        """Read the current version of the report."""
        return self.table.read()
