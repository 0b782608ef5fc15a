"""A unified table of error events from both feeds, for cross-supplier analysis."""

from pyspark.sql import DataFrame, SparkSession

from labqc.functions.dates import month_start
from labqc.functions.rates import well_has_code
from labqc.functions.text import plain_number
from labqc.operators.lookups import (
    join_first_match,
    with_model_and_site,
    filter_supplier_codes,
)
from labqc.operators.slots import explode_codes
from labqc.operators.totals import union_labelled
from labqc.schemas import ROW_ORDER
from labqc.sources.tables import Tables, store_table
from labqc.sources.workspace import resolve_output_dir

EVENT_PARTITIONS = ("feed", "month_start")


def build_well_events(wells: DataFrame) -> DataFrame:
    """Return the wells that have an error code, renaming ``error_type_id`` to ``error_code``."""
    return wells.filter(well_has_code()).withColumnRenamed(
        "error_type_id", "error_code"
    )


def enrich_events(
    plate_events: DataFrame,
    sample_events: DataFrame,
    instruments: DataFrame,
    sites: DataFrame,
    error_types: DataFrame,
) -> DataFrame:
    """Enrich and union the events of both feeds. Each input row has a single ``error_code``.

    Unlike the published reports, this applies no assay or model filter, and joins never fan out.
    """

    def join_lookups(events: DataFrame, catalogue: DataFrame) -> DataFrame:
        error_lookup = catalogue.withColumnRenamed("error_type_id", "error_code")
        events = join_first_match(
            events, error_lookup, "error_code", ["error_type_description"]
        )
        events = with_model_and_site(events, instruments)
        return join_first_match(
            events, sites, "supplier_site_id", ["supplier_site_name"]
        ).select(
            ROW_ORDER,
            "error_code",
            "error_type_description",
            "instrument_id",
            "instrument_model",
            "supplier_site_id",
            "supplier_site_name",
            "country_code",
            "test_type_id",
            "test_date",
            month_start(),
        )

    enriched_samples = join_lookups(sample_events, filter_supplier_codes(error_types))
    return union_labelled(
        "feed",
        plate=join_lookups(plate_events, error_types),
        sample=enriched_samples.withColumn(
            "instrument_id", plain_number("instrument_id")
        ),
    )


def unified_error_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched error events of both feeds to one table, partitioned by feed and month."""
    tables = Tables(spark, data_dir)
    # Range partitioning gives equally sized tasks that span few months, avoiding skew and small files.
    plate_events = build_well_events(tables.wells).repartitionByRange(
        "test_date", ROW_ORDER
    )
    sample_events = explode_codes(tables.samples).repartitionByRange(
        "test_date", ROW_ORDER
    )
    events = enrich_events(
        plate_events,
        sample_events,
        tables.instruments,
        tables.sites,
        tables.error_types,
    )
    return store_table(
        events,
        f"{resolve_output_dir(spark, output_dir)}/error_events",
        EVENT_PARTITIONS,
    )
