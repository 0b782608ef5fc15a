"""Test the reusable operators against brute-force implementations."""

import random
from datetime import datetime, timedelta
from itertools import accumulate, combinations, groupby, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from labqc.operators import joins, ordering, slots, vectors
from labqc.operators.graph import with_connected_components
from labqc.operators.spelling import find_fuzzy_match_edges
from labqc.operators.versions import build_scd2_history
from labqc.sources.tables import Tables
from tests import brute_force
from tests.support import assert_same_rows, collect_tuples

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


def test_null_join_keys_match_each_other(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (2, "c")], "key int, x string")
    right = spark.createDataFrame(
        [(None, "n"), (1, "p"), (1, "q"), (3, "r")], "key int, y string"
    )
    expected = [(1, "a", "p"), (1, "a", "q"), (None, "b", "n"), (2, "c", None)]
    assert_same_rows(
        joins.join_natural(left, right.withColumn("src_row", lit(1))), expected
    )
    assert_same_rows(
        joins.join_null_safe(left, right, ["key"], "full"), [*expected, (3, None, "r")]
    )
    assert_same_rows(
        joins.semi_join(left, right.select("key")), [(1, "a"), (None, "b")]
    )


def test_natural_join_without_shared_columns_raises_instead_of_cross_joining(spark):
    with pytest.raises(ValueError, match="shared column"):
        joins.join_natural(spark.range(1), spark.range(1).toDF("other"))


@few_examples
@given(
    st.sets(
        st.integers(-(2**63), 2**63 - 1) | st.integers(-70_000, 70_000), min_size=20
    )
)
def test_row_numbers_are_consecutive_for_arbitrary_positions(spark, positions):
    pairs = [
        (position, copy) for position in positions for copy in range(1 + position % 3)
    ]
    df = spark.createDataFrame(pairs, "src_row bigint, copy int")
    expected = [
        (*pair, row_number) for row_number, pair in enumerate(sorted(pairs), start=1)
    ]
    assert_same_rows(ordering.number_rows(df, "number", then_by=["copy"]), expected)


def test_running_aggregates_carry_across_blocks_and_regions(spark):
    rng = random.Random(3)
    positions = accumulate(rng.choice([1, 1, 1, 2**15, 2**39]) for _ in range(500))
    data = [
        (p, rng.choice("aab"), rng.randrange(3), rng.randrange(1000)) for p in positions
    ]
    df = spark.createDataFrame(data, "src_row bigint, key string, day int, value int")
    expected_maxima = [
        (*r, max(e[3] for e in data if e[1] == r[1] and e[0] <= r[0])) for r in data
    ]
    expected_totals = [
        (*r, sum(e[3] for e in data if e[1] == r[1] and (e[2], e[0]) <= (r[2], r[0])))
        for r in data
    ]
    assert_same_rows(
        ordering.running_max(df, "most", "value", ["key"]), expected_maxima
    )
    assert_same_rows(
        ordering.running_sum(df, "total", "value", ["key"], ["day"]), expected_totals
    )


def test_scd2_versions_merge_across_partition_boundaries(spark, spark_settings):
    spark_settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark_settings("spark.sql.shuffle.partitions", "23")
    rng = random.Random(4)
    observations, expected = [], []
    for key, n_runs in {"crowded": 40, "quiet": 1, "usual": 3}.items():
        values = [
            value
            for value in rng.choices([None, 1, 2], k=n_runs)
            for _ in range(rng.choice([1, 1, 2, 150]))
        ]
        times = [
            None,
            *(datetime(2024, 1, 1) + timedelta(n // 4) for n in range(1, len(values))),
        ]
        series = list(zip(times, values, strict=True))
        observations += [
            (key, time, n, value) for n, (time, value) in enumerate(series)
        ]
        starts = [
            next(run)
            for _, run in groupby(series, key=lambda observation: observation[1])
        ]
        for version, ((start, value), (end, _)) in enumerate(
            pairwise([*starts, (None, None)]), 1
        ):
            expected.append((key, version, value, start, end))
    df = spark.createDataFrame(
        observations, "key string, at timestamp_ntz, n int, reading int"
    )
    assert_same_rows(build_scd2_history(df, "key", ["reading"], "at", "n"), expected)


def test_explode_slots_matches_split_unpivot_and_filter(spark, awkward_dir):
    code_lists_df = Tables(spark, awkward_dir).samples.select(
        "src_row", "error_code_list"
    )
    expected_df = slots.drop_unused_slots(
        slots.unpivot_slots(slots.split_slots_to_columns(code_lists_df))
    )
    columns = ["src_row", "name", "error_code"]
    assert_same_rows(
        slots.explode_slots(code_lists_df).select(columns),
        collect_tuples(expected_df.select(columns)),
    )


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(1000), 700)
    edges = [
        *pairwise(nodes[:300]),
        *((nodes[300], spoke) for spoke in nodes[301:450]),
        *(rng.choices(nodes[450:650], k=2) for _ in range(150)),
    ]
    expected = [
        (node, min(component))
        for node, component in brute_force.connected_components(nodes, edges).items()
    ]
    components_df = with_connected_components(
        spark.createDataFrame([(node,) for node in nodes], "node int"),
        "node",
        spark.createDataFrame(edges, "a int, b int"),
        "root",
    )
    assert_same_rows(components_df, expected)


def _add_typos(rng, text, n_edits):
    for _ in range(n_edits):
        index = rng.randrange(len(text) + 1)
        inserted = rng.choice(["", rng.choice(text or "a")])
        text = text[:index] + inserted + text[index + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("copies", [1, 4])
def test_fuzzy_match_edges_connect_strings_within_edit_distance_two(spark, copies):
    rng = random.Random(copies)
    texts = set()
    # Each base string uses its own two- or three-letter alphabet, so repeated substrings are common.
    for codepoint in range(0x4E00, 0x4E00 + 900 // copies, 3):
        alphabet = [
            chr(codepoint),
            chr(codepoint + 1),
            rng.choice([chr(codepoint), "😀"]),
        ]
        text = "".join(rng.choices(alphabet, k=rng.choice([2, 5, 6, 9, 30, 400])))
        texts |= {
            text,
            *(_add_typos(rng, text, rng.randint(1, 5)) for _ in range(copies)),
        }
    expected_edges = [
        pair
        for pair in combinations(texts, 2)
        if brute_force.is_within_edit_distance(*pair, 2)
    ]
    edges = collect_tuples(
        find_fuzzy_match_edges(
            spark.createDataFrame([(t,) for t in texts], "name string")
        )
    )
    assert all(brute_force.is_within_edit_distance(a, b, 2) for a, b in edges)
    assert brute_force.connected_components(
        texts, edges
    ) == brute_force.connected_components(texts, expected_edges)


def _vectors(spark, entries):
    return spark.createDataFrame(entries, "item int, feature string, weight double")


def test_clusters_recover_separable_groups_and_are_numbered_by_lowest_item(spark):
    entries = [(item, "xyz"[item % 3], 1 + item / 1000) for item in range(30)]
    clusters_df = vectors.assign_clusters(_vectors(spark, entries), 3)
    assert_same_rows(clusters_df, [(item, item % 3 + 1) for item in range(30)])


def test_distinct_vectors_each_get_a_cluster_when_fewer_than_k(spark):
    entries = [(1, "x", 1.0), (2, "y", 1.0), (3, "x", 1.0)]
    assert_same_rows(
        vectors.assign_clusters(_vectors(spark, entries), 6), [(1, 1), (2, 2), (3, 1)]
    )


def test_feature_hash_collisions_do_not_merge_clusters(spark):
    names_df = spark.range(20_000).selectExpr("CAST(id AS string) AS name")
    colliding_features = [
        row.name for row in names_df.filter("pmod(hash(name), 2048) = 0").take(3)
    ]
    entries = [
        (item, colliding_features[item % 3], 1 + item / 1000) for item in range(30)
    ]
    clusters_df = vectors.assign_clusters(_vectors(spark, entries), 3)
    assert_same_rows(clusters_df, [(item, item % 3 + 1) for item in range(30)])


def test_no_cluster_is_empty_for_nearly_identical_vectors(spark):
    entries = [(item, f"feature {item % 7}", 1e-200) for item in range(14)]
    cluster_by_item = dict(
        collect_tuples(vectors.assign_clusters(_vectors(spark, entries), 4))
    )
    assert set(cluster_by_item.values()) == {1, 2, 3, 4}
    assert all(cluster_by_item[item] == cluster_by_item[item + 7] for item in range(7))
