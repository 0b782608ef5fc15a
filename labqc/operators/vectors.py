"""Operations and clustering on sparse vectors stored as ``(item, feature, weight)`` rows."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    from_json,
    lit,
    row_number,
    sha2,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from labqc.operators.joins import join_derived
from labqc.operators.ordering import number_rows
from labqc.schemas import ROW_ORDER
from labqc.sources.tasks import map_concurrently
from labqc.sources.workspace import pin

KMEANS_RESTARTS = 4
ITEMS_PER_TASK = 5_000
MIN_TASKS = 2


def l1_normalise(vectors: DataFrame, per: str = "item") -> DataFrame:
    """Scale the weights of each item, or of each feature, to sum to 1."""
    return _normalise_weights(vectors, per, F.sum("weight"))


def l2_normalise(vectors: DataFrame) -> DataFrame:
    """Scale each item's vector to unit Euclidean norm."""
    return _normalise_weights(vectors, "item", sqrt(F.sum(col("weight") ** 2)))


def transpose(vectors: DataFrame) -> DataFrame:
    """Swap items and features."""
    return vectors.select(
        col("feature").alias("item"), col("item").alias("feature"), "weight"
    )


def multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    """Multiply two sparse matrices, joining the features of ``left`` to the items of ``right``."""
    left_entries = left.select(
        "item", col("feature").alias("via"), col("weight").alias("factor")
    )
    return (
        left_entries.join(right.withColumnRenamed("item", "via"), "via")
        .groupBy("item", "feature")
        .agg(F.sum(col("factor") * col("weight")).alias("weight"))
    )


def assign_clusters(vectors: DataFrame, k: int) -> DataFrame:
    """Assign each ``item`` a ``cluster_no`` using the best of several k-means restarts.

    There are exactly ``k`` clusters, or one per distinct vector if that is fewer, numbered from 1
    in order of their minimum item. Identical vectors share a cluster. Points are partitioned and
    sorted by item, so the result does not depend on the input's partitioning or row order.
    """
    sorted_entries = sort_array(collect_list(struct("feature", "weight")))
    item_digests = pin(
        vectors.groupBy("item").agg(sha2(to_json(sorted_entries), 256).alias("digest"))
    )
    deduplicated = item_digests.groupBy("digest").agg(
        F.min("item").alias("item"), count("*").alias("copies")
    )
    point_count = deduplicated.count()
    if point_count <= k or k == 1:
        assignments = deduplicated.withColumn(
            "cluster", col("digest") if k > 1 else lit("")
        )
    else:
        num_partitions = max(MIN_TASKS, point_count // ITEMS_PER_TASK)
        points = deduplicated.join(_as_ml_vectors(vectors), "item").repartition(
            num_partitions, "item"
        )
        assignments = _kmeans(pin(points.sortWithinPartitions("item")), k)
    # The unpartitioned window and the broadcast are safe: both hold only one row per cluster.
    cluster_numbers = assignments.groupBy("cluster").agg(
        row_number().over(Window.orderBy(F.min("item"))).alias("cluster_no")
    )
    numbered = assignments.join(broadcast(cluster_numbers), "cluster").select(
        "digest", "cluster_no"
    )
    return item_digests.join(numbered, "digest").select("item", "cluster_no")


def compute_centroid_distances(vectors: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return each ``item``, its ``cluster_no`` and Euclidean ``centre_distance`` to the centroid.

    The distances are exact. Centroid features missing from an item are accounted for through the
    centroid's squared norm, so the sparse vectors never need to be densified.
    """
    members = vectors.join(clusters, "item")
    centroids = pin(
        members.join(clusters.groupBy("cluster_no").count(), "cluster_no")
        .groupBy("cluster_no", "feature")
        .agg((F.sum("weight") / F.max("count")).alias("centre"))
    )
    # Sum the squares as decimals, so that equal terms cancel without floating-point error.
    centroid_sum_squares = F.sum((col("centre") ** 2).cast("decimal(27,26)"))
    squared_norms = centroids.groupBy("cluster_no").agg(
        centroid_sum_squares.alias("whole_centre")
    )
    missing_sum_squares = (col("whole_centre") - col("centre_on_own_features")).cast(
        "double"
    )
    distance = sqrt(col("on_own_features") + missing_sum_squares)
    return (
        members.join(centroids, ["cluster_no", "feature"])
        .groupBy("item", "cluster_no")
        .agg(
            F.sum((col("weight") - col("centre")) ** 2).alias("on_own_features"),
            centroid_sum_squares.alias("centre_on_own_features"),
        )
        .join(squared_norms, "cluster_no")
        .select("item", "cluster_no", distance.alias("centre_distance"))
    )


def _normalise_weights(vectors: DataFrame, per: str, norm: Column) -> DataFrame:
    with_norms = vectors.join(vectors.groupBy(per).agg(norm.alias("size")), per)
    return with_norms.select(
        "item", "feature", (col("weight") / col("size")).alias("weight")
    )


def _as_ml_vectors(vectors: DataFrame) -> DataFrame:
    """Build a sparse ``features`` vector per item, with one dimension per distinct feature."""
    features = (
        vectors.select("feature").distinct().withColumn(ROW_ORDER, F.hash("feature"))
    )
    dimensions = pin(
        number_rows(features, "dimension", then_by=["feature"]).drop(ROW_ORDER)
    )
    entry = struct((col("dimension") - 1).alias("index"), "weight")
    entries_by_item = join_derived(vectors, dimensions, ["feature"], "inner").groupBy(
        "item"
    )
    # Spark has no SQL function that builds a sparse vector, but it can parse one from JSON.
    vector_struct = struct(
        lit(0).alias("type"),
        lit(dimensions.count()).alias("size"),
        col("entries.index").alias("indices"),
        col("entries.weight").alias("values"),
    )
    schema = StructType().add("features", VectorUDT())
    parsed = from_json(to_json(struct(vector_struct.alias("features"))), schema)
    entry_arrays = entries_by_item.agg(sort_array(collect_list(entry)).alias("entries"))
    return entry_arrays.select("item", parsed["features"].alias("features"))


def _kmeans(points: DataFrame, k: int) -> DataFrame:
    """Assign points to exactly ``k`` ``cluster`` values. Needs more than ``k`` distinct points."""

    def fit(seed: int) -> KMeansModel:
        return KMeans(k=k, seed=seed, weightCol="copies").fit(points)

    models = map_concurrently(points.sparkSession, fit, range(KMEANS_RESTARTS))
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    label = col("prediction").cast("string").alias("cluster")
    assignments = best_model.transform(points).select("digest", "item", label)
    representatives = [
        row[1] for row in assignments.groupBy("cluster").agg(F.min("digest")).collect()
    ]
    if len(representatives) == k:
        return assignments
    # K-means can leave a cluster empty. Moving a point to a singleton cluster never increases cost.
    candidates = assignments.filter(~col("digest").isin(representatives)).orderBy(
        "digest"
    )
    is_reassigned = col("digest").isin(
        [row.digest for row in candidates.take(k - len(representatives))]
    )
    return assignments.withColumn(
        "cluster", when(is_reassigned, col("digest")).otherwise(col("cluster"))
    )
