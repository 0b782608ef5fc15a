"""Learn fault categories shared by both suppliers from code descriptions and co-occurrence.

The suppliers' codes are linked only by the terms that describe them, and text alone does not show
that a lamp and a lens are parts of the same reader. Co-occurrence does, because their codes are
raised together. Each term therefore gets a context vector, built from the terms of the codes that
co-occur with the codes it describes. Each code from either supplier is embedded using the context
vectors of its terms, and the embeddings are then clustered.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from labqc.functions.rates import ratio, well_failed
from labqc.operators.joins import join_derived
from labqc.operators.lookups import (
    PLATE_SUPPLIER_ID,
    SAMPLE_SUPPLIER_ID,
    filter_supplier_codes,
)
from labqc.operators.ordering import first_per_key, top_per_key
from labqc.operators.totals import (
    count_tests_by_code_set,
    counts,
    sum_columns,
    union_labelled,
)
from labqc.operators.vectors import (
    assign_clusters,
    multiply_matrices,
    l2_normalise,
    l1_normalise,
    transpose,
)
from labqc.plans.analysis.code_sets import count_pairs
from labqc.schemas import ROW_ORDER
from labqc.sources.tables import Tables
from labqc.sources.workspace import pin

# Category for failures with no code, or with a code that the catalogue does not describe.
UNCATEGORISED = 0
# Weight of a term in a code's name relative to a term in its description.
NAME_WEIGHT = 2.0
# Descriptions with more terms than this are scaled down to the same total weight.
DESCRIPTION_WORDS = 8
# Weight of a code's own TF-IDF vector relative to its co-occurrence context vector.
OWN_WORDS_WEIGHT = 0.3
LABEL_WORDS = 5


def get_feed_catalogue(error_types: DataFrame) -> DataFrame:
    """Return the first catalogue entry per feed and error code, with ``item`` as its id."""
    entries = union_labelled(
        "feed",
        plate=filter_supplier_codes(error_types, PLATE_SUPPLIER_ID),
        sample=filter_supplier_codes(error_types, SAMPLE_SUPPLIER_ID),
    )
    deduplicated = first_per_key(
        entries.dropna(subset="error_type_id"), ["feed", "error_type_id"]
    )
    return deduplicated.withColumnsRenamed(
        {ROW_ORDER: "item", "error_type_id": "error_code"}
    )


def build_tfidf_vectors(catalogue: DataFrame) -> DataFrame:
    """Build an L2-normalised TF-IDF vector from each entry's name and description."""

    def tokenise(column: str) -> Column:
        return array_distinct(regexp_extract_all(lower(column), lit(r"\p{L}{3,}"), 0))

    def explode_terms(column: str, weight: Column) -> DataFrame:
        term = explode(tokenise(column)).alias("feature")
        return catalogue.select("item", term, weight.alias("weight"))

    length = greatest(
        array_size(tokenise("error_type_description")), lit(DESCRIPTION_WORDS)
    )
    term_weights = (
        explode_terms("error_type_name", lit(NAME_WEIGHT))
        .unionByName(
            explode_terms("error_type_description", DESCRIPTION_WORDS / length)
        )
        .groupBy("item", "feature")
        .agg(*sum_columns("weight"))
    )
    idf = log((catalogue.count() + 1) / col("count"))
    with_doc_freq = term_weights.join(
        term_weights.groupBy("feature").count(), "feature"
    )
    return l2_normalise(with_doc_freq.withColumn("weight", col("weight") * idf))


def find_cooccurring_codes(catalogue: DataFrame, code_sets: DataFrame) -> DataFrame:
    """Find pairs of sample codes that co-occur significantly more often than expected by chance."""
    failed_tests = code_sets.agg(F.sum("tests")).scalar()
    expected_count = col("tests_a").cast("double") * col("tests_b") / failed_tests
    excess = col("tests_both") - col("by_chance") - 2 * sqrt("by_chance") - 1
    sample_codes = catalogue.filter(col("feed") == "sample").select(
        "error_code", "item"
    )
    pairs = pin(
        count_pairs(code_sets)
        .withColumn("by_chance", expected_count)
        .join(sample_codes.toDF("code_a", "item"), "code_a")
        .join(sample_codes.toDF("code_b", "feature"), "code_b")
        .select("item", "feature", excess.alias("weight"))
        .filter(col("weight") > 0)
    )
    return l1_normalise(pairs.unionByName(transpose(pairs)))


def categorise_codes(
    error_types: DataFrame, code_sets: DataFrame, num_clusters: int = 6
) -> DataFrame:
    """Assign a ``category_no`` and ``label`` to each described ``error_code`` in either ``feed``.

    ``code_sets`` is the output of :func:`~labqc.operators.totals.count_tests_by_code_set` for the
    sample feed.
    """
    catalogue = pin(get_feed_catalogue(error_types))
    tfidf = pin(build_tfidf_vectors(catalogue))
    cooccurring_terms = multiply_matrices(
        find_cooccurring_codes(catalogue, code_sets), tfidf
    )
    term_contexts = multiply_matrices(
        transpose(l1_normalise(tfidf, per="feature")), cooccurring_terms
    )
    embeddings = (
        l2_normalise(pin(multiply_matrices(tfidf, term_contexts)))
        .unionByName(tfidf.withColumn("weight", col("weight") * OWN_WORDS_WEIGHT))
        .groupBy("item", "feature")
        # Round to single precision to mask floating-point differences due to summation order.
        .agg(F.sum("weight").cast("float").cast("double").alias("weight"))
    )
    clusters = pin(
        assign_clusters(pin(embeddings), num_clusters).toDF("item", "category_no")
    )
    labelled = clusters.join(
        _build_category_labels(tfidf.join(clusters, "item")), "category_no"
    )
    return catalogue.join(labelled, "item").select(
        "feed", "error_code", "category_no", "label"
    )


def _build_category_labels(category_terms: DataFrame) -> DataFrame:
    """Label each category with its highest-weighted terms."""
    weights = category_terms.groupBy("category_no", "feature").agg(
        *sum_columns("weight")
    )
    order_by = [col("weight").cast("float").desc(), "feature"]
    top_terms = top_per_key(weights, ["category_no"], order_by, LABEL_WORDS, "place")
    sorted_terms = sort_array(collect_list(struct("place", "feature")))["feature"]
    return top_terms.groupBy("category_no").agg(
        array_join(sorted_terms, ", ").alias("label")
    )


def compare_categories(
    wells: DataFrame, samples: DataFrame, error_types: DataFrame
) -> DataFrame:
    """Return one row per category, with each supplier's code count, failed tests and failure rate.

    A test with several codes in the same category is counted once for that category.
    ``rate_ratio`` is the plate rate divided by the sample rate.
    """
    code_sets = pin(count_tests_by_code_set(samples))
    categories = pin(categorise_codes(error_types, code_sets))
    failed_wells = (
        wells.filter(well_failed())
        .groupBy(array("error_type_id").alias("codes"))
        .agg(count("*").alias("tests"))
    )
    failures = union_labelled("feed", plate=failed_wells, sample=code_sets)
    exploded = failures.withColumn("error_code", explode("codes"))
    category_failures = (
        join_derived(exploded, categories, ["feed", "error_code"])
        .fillna(UNCATEGORISED, ["category_no"])
        .select("category_no", "feed", "codes", "tests")
        .distinct()
    )
    agg_exprs = []
    for feed, df in {"plate": wells, "sample": samples}.items():
        matches_feed = col("feed") == feed
        failed_tests = zeroifnull(F.sum(when(matches_feed, col("tests"))))
        agg_exprs += [
            *counts(**{f"{feed}_codes": matches_feed & col("error_code").isNotNull()}),
            failed_tests.alias(f"{feed}_failed"),
            ratio(failed_tests, lit(df.count())).alias(f"{feed}_rate"),
        ]
    return (
        category_failures.unionByName(categories, allowMissingColumns=True)
        .groupBy("category_no")
        .agg(coalesce(F.max("label"), lit("uncategorised")).alias("label"), *agg_exprs)
        .withColumn("rate_ratio", ratio("plate_rate", "sample_rate"))
    )


def shared_error_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn fault categories common to both suppliers, and compare their failure rates in each."""
    tables = Tables(spark, data_dir)
    return compare_categories(tables.wells, tables.samples, tables.error_types)


def error_code_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the fault category assigned to each error code from either supplier."""
    tables = Tables(spark, data_dir)
    return categorise_codes(
        tables.error_types, pin(count_tests_by_code_set(tables.samples))
    )
