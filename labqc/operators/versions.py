"""Build SCD Type 2 history from observations, scaling to any number of observations per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from labqc.sources.workspace import pin


def build_scd2_history(
    df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    time_col: str,
    tiebreak_col: str,
) -> DataFrame:
    """Return one row per consecutive run of unchanged ``tracked_cols`` for each non-null ``key``.

    The result adds ``version_no``, ``valid_from`` and ``valid_to``, which is null for the current
    version. Comparisons are null-safe. Only a key's first observation may have a null ``time_col``.

    Observations are range-partitioned into slices of equal size, so a skewed key is spread over
    several tasks. Changes are detected within each slice, and a key's slice boundaries are then
    reconciled using one summary row per slice.
    """
    order_cols = [time_col, tiebreak_col]
    slice_keys = [key, "slice"]
    observations = df.select(key, *order_cols, struct(*tracked_cols).alias("value"))
    # Range bounds are sampled, so materialize the slices before anything depends on them.
    partitioned = observations.repartitionByRange(key, *order_cols)
    sliced = pin(partitioned.withColumn("slice", spark_partition_id()))

    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_cols)
    version_starts = (
        sliced.withColumn(
            "unchanged", lag("value").over(slice_window).eqNullSafe(col("value"))
        )
        .filter(~col("unchanged"))
        .withColumn("start_no", row_number().over(slice_window))
        .withColumn("next_start", lead(time_col).over(slice_window))
    )
    is_first_in_slice = col("start_no") == 1
    summaries = version_starts.groupBy(*slice_keys).agg(
        count("*").alias("starts"),
        min_by(struct("value", time_col, "next_start"), "start_no").alias("head"),
        max_by("value", "start_no").alias("last_value"),
    )
    return (
        version_starts.join(
            _reconcile_slice_boundaries(summaries, key, time_col), slice_keys
        )
        .filter(~(is_first_in_slice & col("continues")))
        .select(
            key,
            (col("shift") + col("start_no")).alias("version_no"),
            "value.*",
            col(time_col).alias("valid_from"),
            coalesce("next_start", "start_in_later_slice").alias("valid_to"),
        )
    )


def _reconcile_slice_boundaries(
    summaries: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Compute each slice's continuation flag, version offset and next start in a later slice.

    ``continues`` is true if a slice starts with the previous slice's last value, so its first row
    is not a new version. ``shift`` is the offset from ``start_no`` to the key's version number.
    """
    ascending_window = Window.partitionBy(key).orderBy("slice")
    is_continuation = (
        lag("last_value").over(ascending_window).eqNullSafe(col("head.value"))
    )
    new_version_count = col("starts") - col("continues").cast("bigint")
    first_change_time = when(col("continues"), col("head.next_start")).otherwise(
        col(f"head.{time_col}")
    )
    descending_window = Window.partitionBy(key).orderBy(desc("slice"))
    later_slices_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    return summaries.withColumn("continues", is_continuation).select(
        key,
        "slice",
        "continues",
        (F.sum(new_version_count).over(ascending_window) - col("starts")).alias(
            "shift"
        ),
        F.min(first_change_time)
        .over(later_slices_window)
        .alias("start_in_later_slice"),
    )
