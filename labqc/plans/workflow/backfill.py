"""Backfill point-in-time snapshots of the rates, using only wells received before each run date."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lead,
    lit,
    min_by,
    sequence,
    size,
)

from labqc.errors import InputError
from labqc.functions.dates import month_label
from labqc.functions.rates import well_failed
from labqc.plans.reports.condensed import digest_wells
from labqc.plans.reports.plate_rates import (
    RATE_KEYS,
    RATES_REPORT,
    PlateTallies,
    with_model_and_site,
)
from labqc.schemas import ROW_ORDER
from labqc.sources.archive import Archive, Outbox
from labqc.sources.tables import Tables
from labqc.sources.tasks import map_concurrently
from labqc.sources.workspace import pin

FIRST_RUN_DATE = date(2023, 2, 1)
LAST_RUN_DATE = date(2025, 2, 1)


def compute_rate_snapshots(tables: Tables, run_dates: Sequence[date]) -> DataFrame:
    """Compute the rates as of each of the ascending ``run_dates``, indexed by ``edition``.

    A well is included from the first run date after its earliest arrival, and excluded if it has no
    arrival time. The feed is read once for all snapshots: a plate affects a group from the arrival
    of its first failed well in that group, and counts towards a month until a late-arriving row
    replaces its first row in feed order.
    """
    run_date_array = lit(list(run_dates)).cast("array<date>")
    first_snapshot_index = size(
        F.filter(run_date_array, lambda run_date: run_date <= col("arrived_on"))
    ).alias("since")
    arrivals = (
        tables.arrivals.filter(col("arrived_at").isNotNull())
        .groupBy(ROW_ORDER)
        .agg(F.min("arrived_at").cast("date").alias("arrived_on"))
        .filter(col("arrived_on") < run_dates[-1])
        .select(ROW_ORDER, first_snapshot_index)
    )
    wells = pin(digest_wells(tables.wells.join(arrivals, ROW_ORDER), "since"))
    last_snapshot_index = lit(len(run_dates) - 1)

    failures = with_model_and_site(
        wells.filter(well_failed()), tables.instruments, tables.sites
    )
    affected_plates = failures.select("*", month_label()).groupBy("plate", *RATE_KEYS)
    affected_plates = affected_plates.agg(
        F.min("since").alias("since"), last_snapshot_index.alias("until")
    )

    plate_window = Window.partitionBy("plate").orderBy("since")
    plate_months = (
        wells.groupBy("plate", "since")
        .agg(
            F.min(ROW_ORDER).alias(ROW_ORDER),
            min_by("test_date", ROW_ORDER).alias("test_date"),
        )
        .select(
            month_label(min_by("test_date", ROW_ORDER).over(plate_window)),
            "since",
            coalesce(lead("since").over(plate_window) - 1, last_snapshot_index).alias(
                "until"
            ),
        )
    )
    affected_counts = _count_plates_per_snapshot(
        affected_plates, RATE_KEYS, "plates_affected"
    )
    return PlateTallies(
        affected_counts,
        _count_plates_per_snapshot(plate_months, RATE_KEYS[:1], "plates"),
    ).rates()


def backfill(tables: Tables, archive: Archive, run_dates: Collection[date]) -> None:
    """Publish a snapshot for each run date, even if it is empty. Other dates are left unchanged."""
    if not run_dates:
        raise InputError("there is no run date to backfill")
    sorted_dates = sorted(set(run_dates))
    snapshots = pin(compute_rate_snapshots(tables, sorted_dates))

    def publish_snapshot(index: int) -> None:
        snapshot = snapshots.filter(col("edition") == index).drop("edition")
        archive.publish(RATES_REPORT, snapshot, sorted_dates[index])

    map_concurrently(tables.spark, publish_snapshot, range(len(sorted_dates)))


def _count_plates_per_snapshot(
    plates: DataFrame, group_keys: Sequence[str], count_column: str
) -> DataFrame:
    """Count plates per group in every snapshot from their ``since`` to their ``until``, inclusive."""
    interval_counts = plates.groupBy(*group_keys, "since", "until").count()
    snapshot_counts = interval_counts.withColumn(
        "edition", explode(sequence("since", "until"))
    )
    return snapshot_counts.groupBy("edition", *group_keys).agg(
        F.sum("count").alias(count_column)
    )


def backfill_report_editions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: date = FIRST_RUN_DATE,
    last_run: date = LAST_RUN_DATE,
) -> DataFrame:
    """Backfill the rates report as of the first day of each month and return the full archive."""
    days = map(date.fromordinal, range(first_run.toordinal(), last_run.toordinal() + 1))
    archive = Outbox.under(spark, output_dir).archive
    backfill(Tables(spark, data_dir), archive, [day for day in days if day.day == 1])
    return archive.read(RATES_REPORT)
