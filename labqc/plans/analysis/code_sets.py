"""Co-occurrence analysis of error codes within a sample test.

A test has at most nine codes, so it yields at most 36 pairs regardless of overall code frequency.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    col,
    count,
    explode,
    lit,
    posexplode,
    sort_array,
    transform,
)

from labqc.functions.codes import SLOT_NAMES, distinct_codes
from labqc.functions.rates import sample_failed
from labqc.operators.graph import with_connected_components
from labqc.operators.joins import join_derived
from labqc.operators.totals import count_tests_by_code_set
from labqc.sources.tables import Tables
from labqc.sources.workspace import pin


def count_codes(code_sets: DataFrame) -> DataFrame:
    """Aggregate test counts per code set into ``code_tests`` per ``error_code``."""
    codes = code_sets.select(explode("codes").alias("error_code"), "tests")
    return codes.groupBy("error_code").agg(F.sum("tests").alias("code_tests"))


def count_pairs(code_sets: DataFrame) -> DataFrame:
    """For each co-occurring code pair, count the tests with both codes and with each code."""
    later_codes = F.slice("codes", col("index") + 2, len(SLOT_NAMES))
    pair_counts = (
        code_sets.select("*", posexplode("codes").alias("index", "code_a"))
        .select("code_a", explode(later_codes).alias("code_b"), "tests")
        .groupBy("code_a", "code_b")
        .agg(F.sum("tests").alias("tests_both"))
    )
    code_counts = count_codes(code_sets)
    return (
        pair_counts.join(code_counts.toDF("code_a", "tests_a"), "code_a")
        .join(code_counts.toDF("code_b", "tests_b"), "code_b")
        .select("code_a", "code_b", "tests_both", "tests_a", "tests_b")
    )


def compute_pair_associations(samples: DataFrame) -> DataFrame:
    """Compute the confidence and lift of each code pair among failed tests."""
    code_sets = pin(count_tests_by_code_set(samples))
    failed_tests = code_sets.agg(F.sum("tests")).scalar()
    n_both, n_a, n_b = (
        col(name).cast("double") for name in ("tests_both", "tests_a", "tests_b")
    )
    return count_pairs(code_sets).withColumns(
        {
            "confidence_a_b": n_both / n_a,
            "confidence_b_a": n_both / n_b,
            "lift": n_both * failed_tests / (n_a * n_b),
        }
    )


def mine_code_sets(
    samples: DataFrame, min_tests: int = 3, support_denominator: int = 500
) -> DataFrame:
    """Mine frequent itemsets of error codes with FP-Growth.

    An itemset is frequent if it occurs in at least ``min_tests`` tests and in at least
    ``1 / support_denominator`` of failed tests. It is maximal if it has no frequent superset. Every
    subset of a frequent itemset is frequent, so only supersets with one more code need checking.
    """
    transactions = pin(
        samples.filter(sample_failed()).select(distinct_codes().alias("items"))
    )
    failed_tests = transactions.count()
    min_count = max(min_tests, math.ceil(failed_tests / support_denominator))
    # Subtract 0.5 so that FPGrowth rounds its count threshold up to exactly min_count.
    min_support = (min_count - 0.5) / max(failed_tests, min_count)
    num_partitions = samples.sparkSession.sparkContext.defaultParallelism
    mined = (
        FPGrowth(minSupport=min_support, numPartitions=num_partitions)
        .fit(transactions)
        .freqItemsets
    )
    itemsets = pin(
        mined.filter(col("freq") >= min_count).select(
            sort_array("items").alias("codes"), "freq"
        )
    )
    subsets = transform("codes", lambda code: array_remove("codes", code))
    non_maximal = itemsets.select(
        explode(subsets).alias("codes"), lit(True).alias("contained")
    )
    return itemsets.join(non_maximal.distinct(), "codes", "left").select(
        array_join("codes", ",").alias("code_set"),
        array_size("codes").alias("set_size"),
        col("freq").alias("tests"),
        (col("freq") / failed_tests).alias("support"),
        col("contained").isNull().alias("is_maximal"),
    )


def group_code_families(
    samples: DataFrame, min_tests: int = 3, jaccard_denominator: int = 10
) -> DataFrame:
    """Assign each code a ``family``: the lowest code in its connected component.

    Two codes share an edge if they co-occur in at least ``min_tests`` tests and their Jaccard
    similarity is at least ``1 / jaccard_denominator``.
    """
    code_sets = pin(count_tests_by_code_set(samples))
    n_both = col("tests_both")
    n_either = col("tests_a") + col("tests_b") - n_both
    pairs = count_pairs(code_sets).filter(
        (n_both >= min_tests) & (n_both * jaccard_denominator >= n_either)
    )
    edges = pairs.select("code_a", "code_b")
    codes = with_connected_components(
        count_codes(code_sets), "error_code", edges, "family"
    )
    family_sizes = codes.groupBy("family").agg(count("*").alias("family_codes"))
    exploded = code_sets.withColumn("error_code", explode("codes"))
    family_test_counts = (
        join_derived(exploded, codes.select("error_code", "family"), ["error_code"])
        .select("family", "codes", "tests")
        .distinct()
        .groupBy("family")
        .agg(F.sum("tests").alias("family_tests"))
    )
    enriched = codes.join(family_sizes, "family").join(family_test_counts, "family")
    return enriched.select(*codes.columns, "family_codes", "family_tests")


def code_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which codes co-occur, and how much more often than expected by chance."""
    return compute_pair_associations(Tables(spark, data_dir).samples)


def frequent_code_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequently co-occurring code sets, which indicate recurring faults."""
    return mine_code_sets(Tables(spark, data_dir).samples)


def code_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster frequently co-occurring codes into families and count the tests each affects."""
    return group_code_families(Tables(spark, data_dir).samples)
