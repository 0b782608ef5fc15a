"""Order-dependent transformations that stay parallel on heavily skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    min_by,
    row_number,
    shiftright,
    struct,
    zeroifnull,
)

from labqc.functions import ColumnOrName, as_column
from labqc.schemas import ROW_ORDER

# ``src_row`` is unique, so its high bits partition a table into ordered groups of bounded size: a
# block spans 2^16 positions, a region 2^24 blocks, and there are at most 2^24 regions.
BLOCK_BITS = 16
REGION_BITS = 40

Aggregate = Callable[[str], Column]
Combine = Callable[..., Column]


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName = ROW_ORDER
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``order_by``. Null is a valid key.

    This uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    return _select_one_per_key(df, keys, lambda row: min_by(row, order_by))


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: ColumnOrName = ROW_ORDER
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest ``order_by``."""
    return _select_one_per_key(df, keys, lambda row: max_by(row, order_by))


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so no task receives a large group in full.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(
        col(rank_col) <= limit
    )


def number_rows(
    df: DataFrame, output_col: str, then_by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers from 1, ordered by ``src_row`` and then by ``then_by``."""
    return _running_aggregate(
        df, output_col, lit(1), F.sum, _null_safe_sum, then_by=then_by
    )


def running_sum(
    df: DataFrame,
    output_col: str,
    value: ColumnOrName,
    keys: Sequence[str] = (),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive running sum of ``value``, partitioned by non-null ``keys``.

    Rows are ordered by ``first_by`` (a coarse, non-null column such as a date), then ``src_row``.
    """
    return _running_aggregate(
        df, output_col, value, F.sum, _null_safe_sum, keys, first_by
    )


def running_max(
    df: DataFrame, output_col: str, value: ColumnOrName, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the inclusive running max of ``value`` in ``src_row`` order, per non-null ``keys``."""
    return _running_aggregate(df, output_col, value, F.max, greatest, keys)


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], selector: Callable
) -> DataFrame:
    value_struct = struct(*(name for name in df.columns if name not in keys))
    selected = df.groupBy(*keys).agg(selector(value_struct).alias("_row"))
    return selected.select(*keys, "_row.*").select(*df.columns)


def _null_safe_sum(*terms: ColumnOrName) -> Column:
    return sum(zeroifnull(term) for term in terms)


def _running_aggregate(
    df: DataFrame,
    output_col: str,
    value: ColumnOrName,
    aggregate: Aggregate,
    combine: Combine,
    keys: Sequence[str] = (),
    first_by: Sequence[str] = (),
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Compute a running aggregate with each window limited to one block, region or region list.

    A row's prefix combines the preceding regions, the preceding blocks in its region and the
    preceding rows in its block. Groups depend only on row values, not on sampling or partitioning,
    so the result is deterministic when a task is recomputed.
    """
    region_keys = [*keys, *first_by, "_region"]
    block_keys = [*region_keys, "_block"]

    def agg_preceding(partition_by: Sequence[str], *order_by: str) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return aggregate("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Spark reuses the block totals across both consumers only if this column is non-nullable.
    position = coalesce(ROW_ORDER, lit(0)).cast("bigint")
    bucketed = df.withColumns(
        {
            "_region": shiftright(position, REGION_BITS),
            "_block": shiftright(position, BLOCK_BITS),
            "_value": as_column(value),
        }
    )
    block_totals = bucketed.groupBy(*block_keys).agg(
        aggregate("_value").alias("_value")
    )
    region_totals = block_totals.groupBy(*region_keys).agg(
        aggregate("_value").alias("_value")
    )
    block_prefixes = (
        block_totals.select(
            *block_keys, agg_preceding(region_keys, "_block").alias("_blocks")
        )
        .join(
            region_totals.select(
                *region_keys, agg_preceding(keys, *region_keys).alias("_regions")
            ),
            region_keys,
        )
        .select(*block_keys, combine("_regions", "_blocks").alias("_carried"))
    )
    return (
        bucketed.withColumn("_rows", agg_preceding(block_keys, ROW_ORDER, *then_by))
        .join(block_prefixes, block_keys, "left")
        .select(*df.columns, combine("_carried", "_rows", "_value").alias(output_col))
    )
