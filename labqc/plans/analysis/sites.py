"""Site-level analysis: failure rate trends, peer comparisons and error code breakdowns.

Each row is attributed to the site of its instrument's first record in the instruments table.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    desc,
    lead,
    lit,
    sqrt,
    year,
)

from labqc.functions.dates import month_index, month_start, quarter_start
from labqc.functions.rates import percent, ratio, well_failed, well_has_code
from labqc.functions.records import extract_plate_id
from labqc.operators.joins import join_null_safe
from labqc.operators.lookups import join_first_match, with_model_and_site
from labqc.operators.ordering import top_per_key
from labqc.operators.totals import (
    aggregate_feed_totals,
    sum_columns,
    aggregate_well_counts,
)
from labqc.sources.tables import Tables
from labqc.sources.workspace import pin

SITE = "supplier_site_id"
# Prevents floating-point error in the summed expected failures from pushing a site over its limit.
_LIMIT_TOLERANCE = 1e-6


def aggregate_site_months(
    wells: DataFrame, samples: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Sum both feeds' ``tests`` and ``failed`` by site and ``month_start``, skipping null dates."""
    return (
        aggregate_feed_totals(wells, samples, instruments, month_start())
        .filter(col("month_start").isNotNull())
        .groupBy(SITE, "month_start")
        .agg(*sum_columns("tests", "failed"))
    )


def compute_monthly_trend(site_months: DataFrame) -> DataFrame:
    """Add the current, previous-month, previous-year and year-to-date failure rates.

    ``site_months`` is the output of :func:`aggregate_site_months`. The window frames range over
    calendar months rather than rows, so looking back to a month without tests yields null.
    """
    month_window = Window.partitionBy(SITE).orderBy(month_index("month_start"))
    ytd_window = Window.partitionBy(SITE, year("month_start")).orderBy("month_start")
    return site_months.withColumn("failure_rate", ratio("failed", "tests")).withColumns(
        {
            "previous_month_rate": F.max("failure_rate").over(
                month_window.rangeBetween(-1, -1)
            ),
            "previous_year_rate": F.max("failure_rate").over(
                month_window.rangeBetween(-12, -12)
            ),
            "year_to_date_rate": F.sum("failed").over(ytd_window)
            / F.sum("tests").over(ytd_window),
        }
    )


def find_reporting_gaps(site_months: DataFrame) -> DataFrame:
    """Find month ranges missing from :func:`aggregate_site_months`, up to its latest month."""
    site_months = pin(site_months.select(SITE, "month_start"))
    latest_month = lit(site_months.agg(F.max("month_start")).first()[0]).cast("date")
    next_report = lead("month_start").over(
        Window.partitionBy(SITE).orderBy("month_start")
    )
    return (
        site_months.filter(col(SITE).isNotNull())
        .select(
            SITE,
            add_months("month_start", 1).alias("gap_start"),
            coalesce(add_months(next_report, -1), latest_month).alias("gap_end"),
        )
        .filter(col("gap_start") <= col("gap_end"))
        .withColumns(
            {
                "months": (month_index("gap_end") - month_index("gap_start") + 1).cast(
                    "bigint"
                ),
                "still_silent": col("gap_end") == latest_month,
            }
        )
    )


def compare_with_peers(
    wells: DataFrame, instruments: DataFrame, sigmas: float = 3
) -> DataFrame:
    """Compare each site's failed wells with the count expected for its model, assay and month mix.

    Uses indirect standardisation with a Poisson control limit. Each window partition contains one
    row per site.
    """
    stratum_keys = ["instrument_model", "test_type_id", "month_start"]
    peer_window = Window.partitionBy(*stratum_keys)
    instrument_counts = aggregate_well_counts(
        wells, "instrument_id", "test_type_id", month_start()
    )
    peer_rate = F.sum("failed").over(peer_window) / F.sum("wells").over(peer_window)
    return (
        with_model_and_site(instrument_counts, instruments)
        .groupBy(SITE, *stratum_keys)
        .agg(*sum_columns("wells", "failed"))
        .withColumn("expected", col("wells") * peer_rate)
        .groupBy(SITE)
        .agg(*sum_columns("wells", "failed", "expected"))
        .withColumn("ratio", ratio("failed", "expected"))
        .withColumn("upper_limit", col("expected") + sigmas * sqrt("expected"))
        .withColumn(
            "above_limit", col("failed") - col("upper_limit") > _LIMIT_TOLERANCE
        )
    )


def compute_site_error_rates(
    wells: DataFrame, instruments: DataFrame, sites: DataFrame
) -> DataFrame:
    """Compute the monthly percentage of each site's plates affected by each code (at most 100)."""
    group_keys = [SITE, "month_start"]
    enriched = with_model_and_site(wells, instruments).select(
        "*", month_start(), extract_plate_id()
    )

    def count_plates(df: DataFrame, keys: list[str], alias: str) -> DataFrame:
        return (
            df.select(*keys, "plate")
            .distinct()
            .groupBy(*keys)
            .agg(count("*").alias(alias))
        )

    failures = enriched.filter(well_failed())
    affected = count_plates(failures, [*group_keys, "error_type_id"], "plates_affected")
    joined = join_null_safe(
        affected, count_plates(enriched, group_keys, "site_plates"), group_keys
    )
    return join_first_match(joined, sites, SITE, ["supplier_site_name"]).select(
        SITE,
        "supplier_site_name",
        "month_start",
        "error_type_id",
        "plates_affected",
        "site_plates",
        percent("plates_affected", "site_plates"),
    )


def get_top_codes(
    wells: DataFrame, instruments: DataFrame, error_types: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` codes per site and quarter, by plates affected and then failed wells."""
    failures = wells.filter(
        well_failed() & well_has_code() & col("test_date").isNotNull()
    )
    code_counts = (
        with_model_and_site(failures, instruments)
        .groupBy(SITE, quarter_start(), "error_type_id", extract_plate_id())
        .agg(count("*").alias("failed_wells"))
        .groupBy(SITE, "quarter_start", "error_type_id")
        .agg(count("*").alias("plates_affected"), *sum_columns("failed_wells"))
    )
    order_by = [desc("plates_affected"), desc("failed_wells"), "error_type_id"]
    top_codes = top_per_key(
        code_counts, [SITE, "quarter_start"], order_by, top_n, "place"
    )
    return join_first_match(
        top_codes, error_types, "error_type_id", ["error_type_name"]
    ).select(
        SITE,
        "quarter_start",
        "place",
        "error_type_id",
        "error_type_name",
        "plates_affected",
        "failed_wells",
    )


def site_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's failure rate with the previous month, previous year and year to date."""
    tables = Tables(spark, data_dir)
    return compute_monthly_trend(
        aggregate_site_months(tables.wells, tables.samples, tables.instruments)
    )


def site_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month ranges in which a site reported no tests in either feed."""
    tables = Tables(spark, data_dir)
    return find_reporting_gaps(
        aggregate_site_months(tables.wells, tables.samples, tables.instruments)
    )


def site_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sites with more failed wells than expected for their models, assays and months."""
    tables = Tables(spark, data_dir)
    return compare_with_peers(tables.wells, tables.instruments)


def site_plate_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each error code's monthly rate, using the site's plate count as the denominator."""
    tables = Tables(spark, data_dir)
    return compute_site_error_rates(tables.wells, tables.instruments, tables.sites)


def top_codes_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the five error codes that affected the most plates per site and quarter."""
    tables = Tables(spark, data_dir)
    return get_top_codes(tables.wells, tables.instruments, tables.error_types)
