"""Reshape the error code lists of sample tests into columns or rows, without a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    posexplode_outer,
)

from labqc.functions.codes import (
    SLOT_NAMES,
    distinct_codes,
    split_code_list,
    slot_items,
    slot_name,
)
from labqc.functions.rates import sample_failed


def split_slots_to_columns(samples: DataFrame) -> DataFrame:
    """Replace the code list with one column per slot and a count of the overflow items."""
    slot_cols = {name: get("_items", index) for index, name in enumerate(SLOT_NAMES)}
    dropped_count = greatest(array_size("_items") - len(SLOT_NAMES), lit(0)).cast(
        "bigint"
    )
    return (
        samples.withColumn("_items", split_code_list())
        .withColumns({**slot_cols, "dropped_items": dropped_count})
        .drop("_items", "error_code_list")
    )


def unpivot_slots(wide_df: DataFrame) -> DataFrame:
    """Unpivot the slot columns into rows of ``name`` and ``error_code``, including unused slots."""
    id_cols = [name for name in wide_df.columns if name not in SLOT_NAMES]
    return wide_df.unpivot(id_cols, list(SLOT_NAMES), "name", "error_code")


def drop_unused_slots(long_df: DataFrame) -> DataFrame:
    """Drop unused slots except the first slot, so that a test without errors keeps one row."""
    return long_df.filter(
        (col("name") == SLOT_NAMES[0]) | col("error_code").isNotNull()
    )


def explode_slots(samples: DataFrame) -> DataFrame:
    """Explode the code list into one row per used slot: ``name``, ``error_code`` and ``is_repeat``.

    A test without a list keeps one row, in the first slot. ``is_repeat`` is true if an earlier slot
    of the same test holds the same string. This yields the same rows as splitting, unpivoting and
    filtering, without the ninefold intermediate expansion.
    """
    first_index = array_position("_items", col("error_code")) - 1
    return (
        samples.withColumn("_items", slot_items())
        .select("*", posexplode_outer("_items").alias("_index", "error_code"))
        .withColumns(
            {
                "name": slot_name(coalesce("_index", lit(0))),
                "is_repeat": coalesce(first_index < col("_index"), lit(False)),
            }
        )
        .drop("_items", "_index", "error_code_list")
    )


def explode_first_slots(samples: DataFrame) -> DataFrame:
    """Like :func:`explode_slots`, but keep only the first occurrence of each code per test."""
    return explode_slots(samples).filter(~col("is_repeat")).drop("is_repeat")


def explode_codes(samples: DataFrame) -> DataFrame:
    """Return one row per test and distinct ``error_code``, dropping tests without a code list."""
    return samples.filter(sample_failed()).withColumn(
        "error_code", explode(distinct_codes())
    )
