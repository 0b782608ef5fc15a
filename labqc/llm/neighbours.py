"""Inner-product nearest neighbour search over a persisted, sharded collision-counting index."""

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from labqc.llm import files
from labqc.llm.batches import distribute_library
from labqc.llm.collision_index import CollisionIndex, TopKSearch, collision_threshold
from labqc.operators.joins import shuffle_partitions
from labqc.operators.ordering import top_per_key
from labqc.sources.storage import Storage
from labqc.sources.workspace import resolve_output_dir

NUM_NEIGHBOURS = 20
NUM_PROJECTIONS = 48
TARGET_RECALL = 0.95
SHARD_VECTORS = 16 * 1024
SHARDS_PER_GROUP = 64
BLOCK_QUERIES = 2048
HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VectorIndex:
    """Index manifest with each shard's ``uri``, ``dimensions`` and shard group (``shelf``)."""

    shards: DataFrame
    shelves: int
    projections: int


def build_vector_index(
    vectors: DataFrame,
    index_dir: str | None = None,
    projections: int = NUM_PROJECTIONS,
    shard_vectors: int = SHARD_VECTORS,
    shards_per_shelf: int = SHARDS_PER_GROUP,
) -> VectorIndex:
    """Index each ``embedding`` by ``vec_id``, in shard files of about ``shard_vectors`` vectors.

    Rows with a null id are skipped, as are vectors that are null, empty or zero or have a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Empty input produces an empty index. Extra columns are ignored.
    """
    spark = vectors.sparkSession
    root = files.qualified(spark, resolve_output_dir(spark, index_dir))

    def write_shard(rows: pa.Table) -> pa.Table:
        file_name = f"{files.unique_attempt_name('shard')}.arrow"
        ids = rows["vec_id"].to_numpy()
        files.write_arrays(
            f"{root}/{file_name}",
            CollisionIndex.arrays(ids, _to_embedding_matrix(rows), projections),
        )
        return (
            rows.select(["dimensions", "shard"])
            .slice(0, 1)
            .append_column("name", [[file_name]])
        )

    distribute_library(spark)
    num_shards = math.ceil(vectors.count() / shard_vectors) or 1
    num_groups = math.ceil(num_shards / shards_per_shelf)
    by_shard = (
        _get_valid_vectors(vectors)
        .withColumn("shard", _hash_partition_id(num_shards))
        .groupBy("dimensions", "shard")
    )
    manifest = by_shard.applyInArrow(
        write_shard, "dimensions int, shard int, name string"
    )
    manifest.withColumn("shelf", col("shard") % num_groups).write.parquet(
        f"{root}/shards"
    )
    settings = {"shelves": num_groups, "projections": projections}
    Storage(spark).write_text(f"{root}/index.json", json.dumps(settings))
    return load_vector_index(spark, root)


def load_vector_index(spark: SparkSession, index_dir: str) -> VectorIndex:
    """Load an index that was built in or copied to ``index_dir``."""
    root = files.qualified(spark, index_dir)
    settings = json.loads(Storage(spark).read_text(f"{root}/index.json"))
    manifest = spark.read.parquet(f"{root}/shards")
    return VectorIndex(
        manifest.withColumn("uri", concat(lit(f"{root}/"), "name")), **settings
    )


def nearest_neighbours(
    queries: DataFrame,
    index: VectorIndex,
    k: int = NUM_NEIGHBOURS,
    recall: float = TARGET_RECALL,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Find the top ``k`` indexed vectors by inner product for each query, excluding its own id.

    The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. Each true
    neighbour is found with probability at least ``recall``, regardless of the data, and ties go to
    the lower id. Each task searches one shard group for one block of queries and emits only the top
    hits per query, so the indexed vectors are never reshuffled.

    ``queries`` is validated and deduplicated as in ``build_vector_index``. Only vectors of the same
    dimension are compared. A query with fewer than ``k`` candidates returns them all, and one with
    no candidates returns no rows.
    """
    spark = queries.sparkSession
    threshold = collision_threshold(index.projections, recall)

    def search_shard_group(query_block: pa.Table, shard_group: pa.Table) -> pa.Table:
        if not len(query_block):
            return HITS_SCHEMA.empty_table()
        query_pairs = zip(
            query_block["vec_id"].to_pylist(),
            _to_embedding_matrix(query_block).astype(np.float64),
            strict=True,
        )
        searches = [TopKSearch(query_id, query, k) for query_id, query in query_pairs]
        for uri in shard_group.sort_by("shard")["uri"].to_pylist():
            shard = CollisionIndex(files.read_arrays(uri))
            for search in searches:
                shard.extend(search, threshold)
        hits = ((np.full(len(s.ids), s.query_id), s.ids, s.scores) for s in searches)
        return pa.table(
            [np.concatenate(column) for column in zip(*hits, strict=True)], HITS_SCHEMA
        )

    distribute_library(spark)
    min_blocks = math.ceil(4 * spark.sparkContext.defaultParallelism / index.shelves)
    num_blocks = max(min_blocks, math.ceil(queries.count() / block_queries))
    num_partitions = min(num_blocks * index.shelves, shuffle_partitions(spark))
    query_blocks = _get_valid_vectors(queries).withColumn(
        "block", _hash_partition_id(num_blocks)
    )
    query_blocks = _replicate_and_group(
        query_blocks, "shelf", index.shelves, num_partitions
    )
    shard_groups = _replicate_and_group(
        index.shards, "block", num_blocks, num_partitions
    )
    hits = query_blocks.cogroup(shard_groups).applyInArrow(
        search_shard_group, from_arrow_schema(HITS_SCHEMA)
    )
    top_hits = top_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = exists("embedding", lambda x: x != 0)
    valid_rows = vectors.where(isnotnull("vec_id") & is_finite & is_nonzero)
    by_id = valid_rows.groupBy(col("vec_id").cast("bigint").alias("vec_id"))
    min_embedding = F.min("embedding")
    return by_id.agg(
        min_embedding.alias("embedding"), size(min_embedding).alias("dimensions")
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), num_partitions).cast("int")


def _replicate_and_group(
    rows: DataFrame, replica_col: str, num_replicas: int, num_partitions: int
) -> GroupedData:
    """Replicate rows for each value of ``replica_col``, then group by block and shard group."""
    replicated = rows.withColumn(
        replica_col, explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    group_keys = ["dimensions", "shelf", "block"]
    return replicated.repartition(num_partitions, *group_keys).groupBy(*group_keys)


def _to_embedding_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
