"""Streaming jobs on the plate feed: the two plate reports and daily failure rate alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import DataStreamWriter

from labqc.functions.dates import month_partition
from labqc.functions.rates import is_bad_day, ratio, well_failed
from labqc.operators.totals import (
    filter_with_instrument_and_date,
    sum_columns,
    aggregate_well_counts,
)
from labqc.plans.reports.condensed import digest_wells
from labqc.plans.reports.plate_details import error_details
from labqc.plans.reports.plate_rates import compute_count_deltas
from labqc.plans.reports.stored_rates import StoredRates
from labqc.schemas import PLATE_FEED, table_ddl
from labqc.sources.stored import KeyedLog, VersionedTable, create_empty_df
from labqc.sources.tables import Tables
from labqc.sources.workspace import pin
from labqc.streaming.job import StreamJob

_DIGEST_SCHEMA = (
    "plate string, test_date date, error_count bigint, instrument_id string, "
    "country_code string, error_type_id string, src_row bigint"
)
_DAY_COUNTS_SCHEMA = "instrument_id string, test_date date, failed_code string, wells bigint, failed bigint"
_ALERTS_SCHEMA = (
    "instrument_id string, test_date date, wells bigint, failed bigint, failure_rate double, "
    "top_code string"
)


class DetailsStream(StreamJob):
    """Appends each incoming well with an error code to the details report, using static lookups.

    The job is stateless, and Spark's file sink guarantees exactly-once output.
    """

    source_table = PLATE_FEED

    def __init__(self, spark: SparkSession, folder: str, lookups: Tables):
        super().__init__(spark, folder)
        self._lookups = (
            lookups.instruments,
            lookups.assays,
            lookups.error_types,
            lookups.sites,
        )
        self._path = f"{folder}/details"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        details = error_details(stream, *self._lookups)
        return details.writeStream.format("parquet").option("path", self._path)

    def result(self) -> DataFrame:
        schema = error_details(
            create_empty_df(self.spark, table_ddl(PLATE_FEED)), *self._lookups
        ).schema
        return self.spark.read.schema(schema).parquet(self._path)


class RatesStream(StreamJob):
    """Incrementally updates the rates report, even when a plate's first row arrives late.

    Such a row can move its plate to a different month's total. A streaming aggregation cannot
    retract a count, so each batch uses a digest log to count the affected plates before and after
    the batch, then applies the delta to the stored report.
    """

    source_table = PLATE_FEED

    def __init__(self, spark: SparkSession, folder: str, lookups: Tables):
        super().__init__(spark, folder)
        self._lookups = (lookups.instruments, lookups.sites)
        self._digests = KeyedLog(spark, f"{folder}/digests", _DIGEST_SCHEMA, ["plate"])
        self._rates = StoredRates(spark, folder)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._add_batch)

    def result(self) -> DataFrame:
        return self._rates.read()

    def _add_batch(self, wells: DataFrame, batch_id: int) -> None:
        incoming = self._digests.write(batch_id, digest_wells(wells))
        existing = pin(self._digests.look_up(incoming, before=batch_id))
        self._rates.add(
            batch_id,
            compute_count_deltas(
                existing, existing.unionByName(incoming), *self._lookups
            ),
        )


class AlertStream(StreamJob):
    """Maintains alerts for days on which at least 20% of an instrument's wells failed.

    Running counts are held in Spark's state store. Alerts are recomputed for each month a batch
    affects, so an alert is retracted when later wells bring its day below the threshold.
    """

    source_table = PLATE_FEED

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = VersionedTable(
            spark, f"{folder}/days", _DAY_COUNTS_SCHEMA, month_partition()
        )
        self._alerts = VersionedTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, month_partition()
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            count_daily_wells(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _store(self, updated_counts: DataFrame, batch_id: int) -> None:
        keys = ["instrument_id", "test_date", "failed_code"]
        months = self._counts.upsert(batch_id, updated_counts, keys)
        self._alerts.replace(batch_id, months, bad_days(self._counts.read(months)))


def count_daily_wells(wells: DataFrame) -> DataFrame:
    """Count wells per instrument and day, grouping failed wells by ``failed_code``."""
    failed_code = when(well_failed(), col("error_type_id")).alias("failed_code")
    return aggregate_well_counts(
        filter_with_instrument_and_date(wells),
        "instrument_id",
        "test_date",
        failed_code,
    )


def bad_days(daily_counts: DataFrame) -> DataFrame:
    """Return high-failure days from :func:`count_daily_wells`, each with its top failure code."""
    code = col("failed_code")
    top_code = F.min(when(code.isNotNull(), struct(-col("failed"), code)))[
        "failed_code"
    ]
    return (
        daily_counts.groupBy("instrument_id", "test_date")
        .agg(
            *sum_columns("wells", "failed"),
            ratio(F.sum("failed"), F.sum("wells")).alias("failure_rate"),
            top_code.alias("top_code"),
        )
        .filter(is_bad_day())
    )
