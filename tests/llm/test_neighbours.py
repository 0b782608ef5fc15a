"""Tests for collision-counting nearest neighbour search against brute force."""

import math
import shutil

import numpy as np
import pytest

from labqc.llm import queries
from labqc.llm.collision_index import CollisionIndex, TopKSearch, collision_threshold
from labqc.llm.neighbours import (
    NUM_PROJECTIONS,
    build_vector_index,
    load_vector_index,
    nearest_neighbours,
)
from tests.support import assert_same_rows, read_rows, collect_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(result, vectors, query_ids, k):
    """Validate every score and rank, then return recall@k."""
    neighbours = {query_id: [] for query_id in query_ids}
    for query_id, rank, vec_id, score in sorted(collect_tuples(result)):
        assert score == pytest.approx(vectors[query_id] @ vectors[vec_id], rel=1e-12)
        neighbours[query_id].append((-score, vec_id))
        assert rank == len(neighbours[query_id]) and vec_id != query_id
    hits = 0
    for query_id, top_k in neighbours.items():
        assert len(top_k) == k and top_k == sorted(top_k)
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        hits += len({vec_id for _, vec_id in top_k} & set(np.argsort(-scores)[:k]))
    return hits / k / len(neighbours)


def test_collision_threshold_is_binomial_quantile():
    assert [collision_threshold(2, recall) for recall in (0.4, 0.5, 0.89, 0.9)] == [
        2,
        1,
        1,
        0,
    ]


def test_query_meets_recall_target(spark, large_dir):
    vectors = np.array([row["embedding"] for row in read_rows(large_dir, "embeddings")])
    result = queries.nearest_vectors(spark, large_dir)
    assert [dtype for _, dtype in result.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        validate_and_compute_recall(result, vectors, range(0, len(vectors), 20), 20)
        >= 0.95
    )


def test_meets_recall_target_with_many_cells_and_skewed_norms(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((1500, 12)) * rng.lognormal(0, 1.5, (1500, 1))
    df = spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    index = build_vector_index(df, shard_vectors=300, shards_per_shelf=2)
    result = nearest_neighbours(df.filter("vec_id < 90"), index, 10)
    assert validate_and_compute_recall(result, vectors, range(90), 10) >= 0.95


def test_verifies_few_candidates_for_well_separated_clusters():
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((100, 32)).repeat(30, 0) + rng.normal(
        0, 0.2, (3000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(
        CollisionIndex.arrays(np.arange(3000), vectors, NUM_PROJECTIONS)
    )
    search = TopKSearch(0, vectors[0], 10)
    num_verified = index.extend(search, collision_threshold(NUM_PROJECTIONS, 0.95))
    assert len(search.ids) == 10 and set(search.ids) < set(range(1, 30))
    assert 10 <= num_verified < 100


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (5, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (4, [-1.0, 0.0]),
    ]
    rows += [(6, [0.5, 0.0]), (6, [9.0, 0.0]), (None, [9.0, 9.0]), (7, [1.0, 1.0, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    df = spark.createDataFrame([*rows, *enumerate(invalid_vectors, 10)], VECTOR_SCHEMA)
    df = df.selectExpr("*", "1 AS shard", "2 AS block", "3 AS score")
    index = build_vector_index(df, shard_vectors=4)
    assert_same_rows(
        nearest_neighbours(df.filter("vec_id = 0 OR vec_id >= 7"), index),
        [(0, 1, 3, 2.0), (0, 2, 5, 2.0), (0, 3, 6, 0.5), (0, 4, 4, -1.0)],
    )
    assert nearest_neighbours(df.limit(0), index).isEmpty()
    assert nearest_neighbours(df, build_vector_index(df.limit(0))).isEmpty()


def test_identical_vectors_break_ties_by_lowest_id(spark):
    vector = np.random.default_rng(5).standard_normal(33).tolist()
    df = spark.createDataFrame([(i, vector) for i in range(500)], VECTOR_SCHEMA)
    index = build_vector_index(df, shard_vectors=100)
    result = nearest_neighbours(df.filter("vec_id IN (1, 499)"), index, 3)
    expected = [(1, 1, 0), (1, 2, 2), (1, 3, 3), (499, 1, 0), (499, 2, 1), (499, 3, 2)]
    assert_same_rows(result.drop("score"), expected)


def test_copied_index_reads_shards_from_new_path(spark, tmp_path):
    df = spark.createDataFrame(
        [(i, [float(i), 1.0]) for i in range(1, 4)], VECTOR_SCHEMA
    )
    build_vector_index(df, str(tmp_path / "built"), projections=16, shard_vectors=2)
    shutil.copytree(tmp_path / "built", tmp_path / "copy")
    index = load_vector_index(spark, str(tmp_path / "copy"))
    assert index.projections == 16
    assert all("/copy/" in shard.uri for shard in index.shards.collect())
    result = nearest_neighbours(df.filter("vec_id = 1"), index)
    assert_same_rows(result, [(1, 1, 3, 4.0), (1, 2, 2, 3.0)])
