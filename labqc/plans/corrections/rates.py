"""Compute the effect of staged corrections on the monthly rates without rewriting the feed."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from labqc.functions.dates import month_start
from labqc.functions.rates import well_failed
from labqc.operators.joins import join_null_safe, semi_join
from labqc.operators.ordering import first_per_key
from labqc.plans.corrections.staging import (
    get_latest_wells,
    load_order,
    get_valid_wells,
)
from labqc.plans.reports.plate_rates import (
    RATE_KEYS,
    RATED_COLUMNS,
    compute_count_deltas,
    compute_plate_counts,
    with_plate,
)
from labqc.plans.reports.stored_rates import StoredRates
from labqc.schemas import ROW_ORDER, WELL_COLUMNS, ddl
from labqc.sources.stored import BatchLog
from labqc.sources.tables import Tables
from labqc.sources.workspace import pin, resolve_output_dir

_WELL_VALUES = {name: WELL_COLUMNS[name] for name in ("test_record_id", *RATED_COLUMNS)}
_VERSIONS_SCHEMA = f"src_row bigint, stage_id bigint, loaded_at timestamp_ntz, plate string, {ddl(_WELL_VALUES)}"
_MEASURES = ("plates_affected", "plates", "percentage")


def merged_order() -> Column:
    """Return the sort key for a corrected feed: existing rows, then inserts in arrival order."""
    return struct(col(ROW_ORDER).isNull(), coalesce(ROW_ORDER, "stage_id"))


def select_representative_wells(wells: DataFrame) -> DataFrame:
    """Reduce a feed to a small set of rows that yields the same rates under any corrections.

    Keeps each plate's first row and one row per distinct failure of each record id. A correction
    to any other row can be treated as an insert, since its plate already has an earlier row.
    """
    plate_dates = with_plate(wells.select(ROW_ORDER, "test_record_id", "test_date"))
    failures = (
        wells.filter(well_failed())
        .withColumns({"test_date": month_start(), "error_count": lit(1).cast("bigint")})
        .groupBy(*_WELL_VALUES)
        .agg(F.min(ROW_ORDER).alias(ROW_ORDER))
    )
    first_rows = first_per_key(plate_dates, ["plate"])
    return with_plate(failures).unionByName(first_rows, allowMissingColumns=True)


def get_latest_corrections(staged: DataFrame) -> DataFrame:
    """Return the latest valid version of each staged well, with the columns needed for rates."""
    versions = get_valid_wells(staged).select("stage_id", "loaded_at", *_WELL_VALUES)
    return with_plate(get_latest_wells(versions))


def get_before_after_snapshots(
    existing: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the current wells before and after applying ``batch`` to the ``existing`` versions.

    All feed rows for an id are current until it is corrected. After that, only its latest
    correction is current, and it takes the position of the first row. Both inputs are deduplicated,
    so a window partition has one row per load and distinct failure, however often the id was sent.
    Rows with a null id are never corrected, and each gets its own window partition.
    """
    null_id_key = when(col("test_record_id").isNull(), col(ROW_ORDER))
    well_window = Window.partitionBy("test_record_id", null_id_key)
    is_known = col("is_known")
    versions = existing.withColumn("is_known", lit(True)).unionByName(
        batch, allowMissingColumns=True
    )
    latest_known_order = F.max(when(is_known, load_order())).over(well_window)
    snapshot_columns = {
        "stood": is_known & (load_order() == latest_known_order),
        "stands": load_order() == F.max(load_order()).over(well_window),
        ROW_ORDER: coalesce(ROW_ORDER, F.min(ROW_ORDER).over(well_window)),
    }
    flagged = pin(versions.withColumns(snapshot_columns))
    return flagged.filter("stood"), flagged.filter("stands")


class IncrementalRates:
    """Stored rates for a feed, updated incrementally from loads of corrections.

    The feed is read only during initialisation. Its representative wells and all corrections are
    logged alongside the report, and each load uses that log to compute before and after counts for
    only the plates it affects. The lookup tables must not change after initialisation; use a new
    folder if they do.
    """

    def __init__(
        self, folder: str, wells: DataFrame, instruments: DataFrame, sites: DataFrame
    ):
        self.rates = StoredRates(wells.sparkSession, folder)
        self._versions = BatchLog(
            wells.sparkSession, f"{folder}/well_versions", _VERSIONS_SCHEMA
        )
        self._wells = wells
        self._lookups = (instruments, sites)

    def initialise(self) -> None:
        """Write the report for the uncorrected feed, unless an earlier run has already done so."""
        if self.rates.table.version() < 0:
            wells = self._versions.write(0, select_representative_wells(self._wells))
            self.rates.add(0, compute_plate_counts(wells, *self._lookups))

    def apply(self, staged: DataFrame) -> None:
        """Apply one load idempotently: reapplying it leaves all counts and months unchanged."""
        self.initialise()
        batch_id = self.rates.table.version() + 1
        batch = self._versions.write(batch_id, get_latest_corrections(staged))
        existing = semi_join(
            self._versions.read(before=batch_id), batch.select("plate")
        )
        before, after = get_before_after_snapshots(existing, batch)
        self.rates.add(
            batch_id,
            compute_count_deltas(before, after, *self._lookups, merged_order()),
        )


def split_into_loads(staged: DataFrame, num_loads: int) -> Iterator[DataFrame]:
    """Split the staged rows into ``num_loads`` loads of roughly equal size, in arrival order."""
    quantiles = [i / num_loads for i in range(1, num_loads)]
    bounds = (
        [int(bound) for bound in staged.approxQuantile("stage_id", quantiles, 0.01)]
        if quantiles
        else []
    )
    for lower, upper in pairwise([None, *bounds, None]):
        batch = staged if lower is None else staged.filter(col("stage_id") > lower)
        yield batch if upper is None else batch.filter(col("stage_id") <= upper)


def diff_rate_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows ``added``, ``removed`` or ``changed`` between two rate snapshots."""
    old = old.withColumnsRenamed({name: f"old_{name}" for name in _MEASURES})
    new = new.withColumnsRenamed({name: f"new_{name}" for name in _MEASURES})
    revision = (
        when(col("old_plates_affected").isNull(), "added")
        .when(col("new_plates_affected").isNull(), "removed")
        .when(col("old_plates_affected") != col("new_plates_affected"), "changed")
        .when(~col("old_plates").eqNullSafe(col("new_plates")), "changed")
    )
    measure_columns = [
        f"{prefix}_{name}" for name in _MEASURES for prefix in ("old", "new")
    ]
    joined = join_null_safe(old, new, RATE_KEYS, "full")
    diff = joined.select(*RATE_KEYS, revision.alias("revision"), *measure_columns)
    return diff.filter(col("revision").isNotNull())


def compute_rate_revisions(
    wells: DataFrame, staged: DataFrame, instruments: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compare a feed's rates before and after applying the staged corrections."""
    before, after = get_before_after_snapshots(
        select_representative_wells(wells), get_latest_corrections(staged)
    )
    return diff_rate_snapshots(
        compute_plate_counts(before, instruments, sites).rates(),
        compute_plate_counts(after, instruments, sites, merged_order()).rates(),
    )


def refresh_plate_error_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Incrementally refresh the stored monthly rates from each load of staged corrections."""
    tables = Tables(spark, data_dir)
    folder = f"{resolve_output_dir(spark, output_dir)}/refreshed_rates"
    report = IncrementalRates(folder, tables.wells, tables.instruments, tables.sites)
    for batch in split_into_loads(tables.staged, loads):
        report.apply(batch)
    return report.rates.read()


def report_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which monthly rates the staged corrections would add, remove or change."""
    tables = Tables(spark, data_dir)
    return compute_rate_revisions(
        tables.wells, tables.staged, tables.instruments, tables.sites
    )
