"""Entity resolution for laboratories whose name variants are counted separately in reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from labqc.functions.text import normalize_name
from labqc.operators.graph import with_connected_components
from labqc.operators.lookups import with_model_and_site
from labqc.operators.ordering import first_per_key
from labqc.operators.spelling import find_fuzzy_match_edges
from labqc.operators.totals import sum_columns, aggregate_well_counts
from labqc.sources.tables import Tables
from labqc.sources.workspace import pin

SITE = "supplier_site_id"


def cluster_site_names(sites: DataFrame) -> DataFrame:
    """Assign each site a ``cluster_id``: the lowest site id in its connected component.

    Two sites share an edge if their normalised names (lower-cased letters and digits) are within
    an edit distance of two. A name with no letters or digits matches nothing.
    """
    deduplicated = first_per_key(sites.filter(col(SITE).isNotNull()), [SITE])
    match_key = normalize_name("supplier_site_name").alias("form")
    site_names = pin(deduplicated.select(SITE, "supplier_site_name", match_key))
    edges = find_fuzzy_match_edges(
        site_names.filter(col("form") != "").select("form").distinct()
    )
    components = with_connected_components(site_names, "form", edges, "spelling")
    cluster_ids = (
        components.filter(col("form") != "")
        .groupBy("spelling")
        .agg(F.min(SITE).alias("cluster_id"))
    )
    return components.join(cluster_ids, "spelling", "left").select(
        SITE, "supplier_site_name", coalesce("cluster_id", SITE).alias("cluster_id")
    )


def add_cluster_totals(
    clustered: DataFrame, wells: DataFrame, instruments: DataFrame
) -> DataFrame:
    """Add cluster-level counts of sites, wells and failed wells to each site."""
    per_instrument = with_model_and_site(
        aggregate_well_counts(wells, "instrument_id"), instruments
    )
    per_site = per_instrument.groupBy(SITE).agg(*sum_columns("wells", "failed"))
    totals = (
        clustered.join(per_site, SITE, "left")
        .fillna(0, ["wells", "failed"])
        .groupBy("cluster_id")
        .agg(
            count("*").alias("cluster_sites"),
            F.sum("wells").alias("cluster_wells"),
            F.sum("failed").alias("cluster_failed"),
        )
    )
    return clustered.join(totals, "cluster_id").select(
        *clustered.columns, *totals.columns[1:]
    )


def site_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites registered under variant spellings and count the failures per cluster."""
    tables = Tables(spark, data_dir)
    return add_cluster_totals(
        cluster_site_names(tables.sites), tables.wells, tables.instruments
    )
