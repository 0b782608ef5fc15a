"""The rates report: the percentage of each month's plates affected by each error code.

The denominator is the month's plate count across all sites, so this is not a per-site failure
rate. A plate counts once in the denominator, in the month of its first row, but can count in the
numerator of every month it spans. A percentage may therefore exceed 100 or be null.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, col, count, lit, min_by

from labqc import schemas
from labqc.functions import ColumnOrName
from labqc.functions.dates import month_label
from labqc.functions.rates import percent, well_failed
from labqc.functions.records import extract_plate_id, extract_well_number
from labqc.operators.joins import join_natural
from labqc.operators.lookups import join_all_matches, with_model_names
from labqc.operators.ordering import first_per_key
from labqc.operators.totals import sum_columns
from labqc.schemas import ROW_ORDER, require_columns
from labqc.sources.archive import Outbox
from labqc.sources.tables import Tables

RATES_REPORT = "error_percentages"
RATE_KEYS = (
    "test_month_year",
    "error_type_id",
    "instrument_model",
    "supplier_site_name",
    "country_code",
)
# Well columns required to compute the rates, in addition to the record id and row order.
RATED_COLUMNS = (
    "instrument_id",
    "country_code",
    "error_type_id",
    "error_count",
    "test_date",
)


@dataclass(frozen=True)
class PlateTallies:
    """The affected and monthly plate counts used to compute the rates, as totals or deltas."""

    affected: DataFrame
    monthly: DataFrame

    def plus(self, delta: "PlateTallies") -> "PlateTallies":
        """Return the counts with ``delta`` applied, dropping groups whose count is zero."""
        affected = self.affected.unionByName(delta.affected).groupBy(*RATE_KEYS)
        monthly = self.monthly.unionByName(delta.monthly).groupBy("test_month_year")
        return _drop_zero_counts(
            affected.agg(*sum_columns("plates_affected")),
            monthly.agg(*sum_columns("plates")),
        )

    def rates(self) -> DataFrame:
        """Compute the report rows. ``monthly`` is broadcast, as it has only one row per month."""
        joined = join_natural(self.affected, broadcast(self.monthly))
        return joined.select("*", percent("plates_affected", "plates"))


def _drop_zero_counts(affected: DataFrame, monthly: DataFrame) -> PlateTallies:
    return PlateTallies(
        affected.filter("plates_affected <> 0"), monthly.filter("plates <> 0")
    )


def with_plate(wells: DataFrame) -> DataFrame:
    """Add the ``plate`` column. Wells without a record id all belong to a single null plate."""
    return wells.select("*", extract_plate_id())


def with_model_and_site(
    wells: DataFrame, instruments: DataFrame, sites: DataFrame
) -> DataFrame:
    """Add the model, site id and site name from every matching instrument and site."""
    instrument_columns = ["instrument_model", "supplier_site_id"]
    instruments = require_columns(
        instruments, schemas.INSTRUMENTS, ["instrument_id", *instrument_columns]
    )
    sites = require_columns(
        sites, schemas.SITES, ["supplier_site_id", "supplier_site_name"]
    )
    wells = join_all_matches(
        wells, with_model_names(instruments), "instrument_id", instrument_columns
    )
    return join_all_matches(wells, sites, "supplier_site_id", ["supplier_site_name"])


def count_affected_plates(
    wells: DataFrame, instruments: DataFrame, sites: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Count the distinct plates with a failed well per month, code, model, site and country.

    ``wells`` must have a ``plate`` column. Each plate contributes ``weight`` to the count. A weight
    column also distinguishes versions of the same plate.
    """
    failures = wells.filter(well_failed()).select(
        "*", month_label(), lit(weight).alias("weight")
    )
    affected_plates = with_model_and_site(failures, instruments, sites).select(
        "plate", "weight", *RATE_KEYS
    )
    return (
        affected_plates.distinct()
        .groupBy(*RATE_KEYS)
        .agg(F.sum("weight").alias("plates_affected"))
    )


def count_monthly_plates(
    wells: DataFrame, order_by: ColumnOrName = ROW_ORDER, weight: Column | int = 1
) -> DataFrame:
    """Count each plate in the month of its first row, which may not be its earliest by date.

    See :func:`count_affected_plates` for ``wells`` and ``weight``.
    """
    plates = wells.withColumn("weight", lit(weight)).groupBy("plate", "weight")
    first_dates = plates.agg(min_by("test_date", order_by).alias("test_date"))
    return first_dates.groupBy(month_label()).agg(F.sum("weight").alias("plates"))


def compute_plate_counts(
    wells: DataFrame,
    instruments: DataFrame,
    sites: DataFrame,
    order_by: ColumnOrName = ROW_ORDER,
) -> PlateTallies:
    """Compute both plate counts from wells with a ``plate`` column, ordered by ``order_by``."""
    return PlateTallies(
        count_affected_plates(wells, instruments, sites),
        count_monthly_plates(wells, order_by),
    )


def compute_count_deltas(
    before: DataFrame,
    after: DataFrame,
    instruments: DataFrame,
    sites: DataFrame,
    order_by: ColumnOrName = ROW_ORDER,
) -> PlateTallies:
    """Compute the plate count deltas between the ``before`` and ``after`` versions of some plates.

    Both inputs must contain all wells of the changed plates. Plates contribute independently, so
    unchanged plates are not needed: old versions are weighted -1 and new versions +1.
    """
    signed_wells = before.withColumn("sign", lit(-1)).unionByName(
        after.withColumn("sign", lit(1))
    )
    return _drop_zero_counts(
        count_affected_plates(signed_wells, instruments, sites, col("sign")),
        count_monthly_plates(signed_wells, order_by, col("sign")),
    )


def compute_error_rates(
    wells: DataFrame, instruments: DataFrame, sites: DataFrame, ordered: bool = False
) -> DataFrame:
    """Compute the rates report, including every failed well regardless of assay or flags.

    ``ordered`` sorts by the key columns as strings, nulls last, so ``01-2024`` precedes ``02-2023``.
    """
    required_columns = [ROW_ORDER, "test_record_id", *RATED_COLUMNS]
    wells = require_columns(wells, schemas.PLATE_FEED, required_columns)
    rates = compute_plate_counts(with_plate(wells), instruments, sites).rates()
    return rates.orderBy(*map(asc_nulls_last, RATE_KEYS)) if ordered else rates


def build_rates_report(tables: Tables, ordered: bool = False) -> DataFrame:
    """Build the rates report from the input tables."""
    return compute_error_rates(tables.wells, tables.instruments, tables.sites, ordered)


def count_plate_errors(
    wells: DataFrame, instruments: DataFrame, error_types: DataFrame, sites: DataFrame
) -> DataFrame:
    """Count failed ``wells`` and their reported ``errors`` per plate and report group.

    ``errors`` counts a well once per combination of lookup matches. Wells are aggregated before the
    lookup joins fan out, which avoids a distinct count over all failed wells.
    """
    group_keys = ["plate", "test_month_year", "country_code", "error_type_id"]
    lookup_columns = ["instrument_model", "supplier_site_name"]
    counts_by_instrument = (
        with_plate(wells.filter(well_failed()))
        .select("*", month_label())
        .groupBy(*group_keys, "instrument_id")
        .agg(count("*").alias("wells"))
    )
    enriched = with_model_and_site(counts_by_instrument, instruments, sites)
    return (
        join_all_matches(enriched, error_types, "error_type_id", [])
        .groupBy(*group_keys, "instrument_id", *lookup_columns)
        .agg(F.sum("wells").alias("errors"), F.max("wells").alias("wells"))
        .groupBy(
            "plate", "test_month_year", *lookup_columns, "country_code", "error_type_id"
        )
        .agg(*sum_columns("errors", "wells"))
    )


def get_first_well_per_plate(wells: DataFrame) -> DataFrame:
    """Return each plate's first row in feed order."""
    value_columns = ["instrument_id", "country_code", "test_date"]
    first_wells = first_per_key(
        wells.select(extract_plate_id(), ROW_ORDER, "test_record_id", *value_columns),
        ["plate"],
    )
    return first_wells.select(
        "plate", ROW_ORDER, extract_well_number(), *value_columns, month_label()
    )


def plate_error_rates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    ordered: bool = False,
) -> DataFrame:
    """Compute, save and publish the monthly percentage of plates affected by each error code."""
    report = build_rates_report(Tables(spark, data_dir), ordered)
    return Outbox.under(spark, output_dir).deliver(RATES_REPORT, report, ordered)


def errors_per_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per plate and code, to show which plates contribute to a monthly rate."""
    tables = Tables(spark, data_dir)
    return count_plate_errors(
        tables.wells, tables.instruments, tables.error_types, tables.sites
    )


def first_row_per_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each plate's first row, which determines the month the plate is counted in."""
    return get_first_well_per_plate(Tables(spark, data_dir).wells)
