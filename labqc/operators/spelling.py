"""Fuzzy matching of strings within edit distance 2, without pairwise comparisons.

Split a string into a prefix, a middle and a suffix, skipping at most one character at each split
point. Two strings that yield the same three segments are within edit distance 2. The converse also
holds, with the splits at their first and last difference. The segments therefore act as a blocking
key, and a string is split only where another diverges from it after a common prefix or suffix.
This keeps the cost close to linear, even for long strings and strings that share boilerplate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    collect_set,
    explode,
    left,
    lit,
    reverse,
    right,
    sequence,
    struct,
    substring,
    xxhash64,
)


def find_fuzzy_match_edges(texts: DataFrame) -> DataFrame:
    """Return edges connecting exactly the strings that match transitively within edit distance 2.

    ``texts`` has one column of distinct, non-null strings. An edit inserts, deletes or replaces one
    character. A group of mutually matching strings yields a star of edges rather than all pairs.
    """
    texts = texts.toDF("text")
    text = col("text")
    prefix_len = col("head")
    suffix_len = col("tail")
    remaining_len = F.length(text) - prefix_len
    # When the common prefix and suffix of two strings overlap, both splits follow the prefix.
    suffix_lengths = array_union(
        "tails", array(remaining_len, remaining_len - 1, remaining_len - 2)
    )
    middle_len = remaining_len - suffix_len - col("skip_first") - col("skip_last")
    blocking_key = struct(
        left(text, prefix_len).alias("head"),
        substring(text, prefix_len + col("skip_first") + 1, middle_len).alias("middle"),
        right(text, suffix_len).alias("tail"),
    )
    splits = (
        _branching_prefix_lengths(texts, text, "heads")
        .join(_branching_prefix_lengths(texts, reverse(text), "tails"), "text")
        .withColumn("head", explode("heads"))
        .withColumn("tail", explode(suffix_lengths))
        .withColumn("skip_first", explode(lit([0, 1])))
        .withColumn("skip_last", explode(lit([0, 1])))
        .filter((suffix_len >= 0) & (middle_len >= 0))
        .select("text", blocking_key.alias("pieces"))
    )
    # Strings in a group differ in at most two characters, so the alphabet bounds the group size.
    edges = splits.select(
        "text", F.min(text).over(Window.partitionBy("pieces")).alias("close_text")
    )
    return edges.filter(text != col("close_text")).distinct()


def _branching_prefix_lengths(
    texts: DataFrame, text_expr: Column, output_col: str
) -> DataFrame:
    """Return, per string, the prefix lengths at which another string with that prefix diverges.

    Prefixes are compared by hash. A collision only adds a redundant split point.
    """
    length = col("length")
    prefixes = (
        texts.select("text", text_expr.alias("spelling"))
        .withColumn("length", explode(sequence(lit(0), F.length("text"))))
        .select(
            xxhash64("text").alias("text_hash"),
            "length",
            xxhash64(left(col("spelling"), length)).alias("start"),
            substring("spelling", length + 1, 1).alias("next"),
        )
    )
    branch_flags = prefixes.groupBy("start").agg(
        (F.min("next") != F.max("next")).alias("forks")
    )
    lengths = (
        prefixes.join(branch_flags.filter("forks"), "start", "semi")
        .groupBy("text_hash")
        .agg(collect_set("length").alias(output_col))
    )
    return texts.join(lengths, xxhash64("text") == col("text_hash")).drop("text_hash")
