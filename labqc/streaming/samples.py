"""Streaming jobs on the sample feed: weekly error code counts and recurring error episodes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from labqc.functions.dates import month_partition, week_start
from labqc.operators.joins import join_derived
from labqc.operators.slots import explode_codes
from labqc.operators.totals import counts, filter_with_instrument_and_date, sum_columns
from labqc.schemas import SAMPLE_FEED
from labqc.sources.stored import VersionedTable
from labqc.sources.workspace import pin
from labqc.streaming.job import StreamJob

SERIES_KEYS = ("instrument_id", "error_code")
# An error code that recurs within this many days belongs to the same episode.
EPISODE_GAP_DAYS = 3

_COUNTS_SCHEMA = "week_start date, country_code string, error_code string, tests bigint, control_tests bigint"
_EPISODES_SCHEMA = (
    "instrument_id double, error_code string, start_date date, end_date date, error_days bigint, "
    "tests bigint, days array<struct<test_date: date, tests: bigint>>"
)


class CodeCountStream(StreamJob):
    """Maintains test counts per week, country and error code using a stateful aggregation."""

    source_table = SAMPLE_FEED

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        month = month_partition("week_start")
        self._counts = VersionedTable(spark, f"{folder}/counts", _COUNTS_SCHEMA, month)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        weekly_counts = (
            explode_codes(stream)
            .groupBy(week_start(), "country_code", "error_code")
            .agg(
                count("*").alias("tests"), *counts(control_tests=col("is_control_test"))
            )
        )
        return weekly_counts.writeStream.outputMode("update").foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _store(self, updated_counts: DataFrame, batch_id: int) -> None:
        self._counts.upsert(
            batch_id, updated_counts, ["week_start", "country_code", "error_code"]
        )


class EpisodeStream(StreamJob):
    """Maintains a table of error episodes, so a persistent fault opens only one service case.

    A late-arriving test may extend an episode or merge two. Spark's session windows support this
    only within a watermark, so each episode stores its daily counts and a batch recomputes the
    episodes near its dates. Partitioning by start and end month lets a batch prune the partitions
    it cannot affect.
    """

    source_table = SAMPLE_FEED

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        partition_key = concat_ws(
            "_", month_partition("start_date"), month_partition("end_date")
        )
        self._episodes = VersionedTable(
            spark, f"{folder}/episodes", _EPISODES_SCHEMA, partition_key
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        errors = explode_codes(filter_with_instrument_and_date(stream)).select(
            *SERIES_KEYS, "test_date"
        )
        return errors.writeStream.foreachBatch(self._add_batch)

    def result(self) -> DataFrame:
        return self._episodes.read().drop("days")

    def _add_batch(self, errors: DataFrame, batch_id: int) -> None:
        table = self._episodes
        new_counts = pin(
            errors.groupBy(*SERIES_KEYS, "test_date").agg(count("*").alias("tests"))
        )
        date_ranges = new_counts.groupBy(*SERIES_KEYS).agg(
            date_sub(F.min("test_date"), EPISODE_GAP_DAYS).alias("reach_start"),
            date_add(F.max("test_date"), EPISODE_GAP_DAYS).alias("reach_end"),
        )
        overlaps_range = (col("end_date") >= col("reach_start")) & (
            col("start_date") <= col("reach_end")
        )
        candidates = table.read(self._spans_near(new_counts))
        affected = pin(
            join_derived(candidates, date_ranges, SERIES_KEYS, "inner").filter(
                overlaps_range
            )
        )
        recomputed = pin(
            episodes(
                new_counts.unionByName(affected.select(*SERIES_KEYS, inline("days")))
            )
        )
        partitions = table.partitions_of(
            recomputed.unionByName(affected, allowMissingColumns=True)
        )
        unchanged = table.read(partitions).join(
            affected, [*SERIES_KEYS, "start_date"], "anti"
        )
        table.replace(batch_id, partitions, unchanged.unionByName(recomputed))

    def _spans_near(self, daily_counts: DataFrame) -> list[str]:
        """Return stored partitions covering a month within the episode gap of any input date."""
        offsets = (-EPISODE_GAP_DAYS, EPISODE_GAP_DAYS)
        bounds = array(
            *(month_partition(date_add("test_date", offset)) for offset in offsets)
        )
        months = [
            month
            for (month,) in daily_counts.select(explode(bounds)).distinct().collect()
        ]
        ranges = {
            partition: partition.split("_") for partition in self._episodes.folders()
        }
        return [
            p
            for p, (start, end) in ranges.items()
            if any(start <= m <= end for m in months)
        ]


def episodes(daily_counts: DataFrame) -> DataFrame:
    """Sessionize error dates per instrument and code into episodes, each with a ``days`` array.

    ``daily_counts`` has ``tests`` per instrument, code and ``test_date``. Repeated keys are summed.
    """
    window = Window.partitionBy(*SERIES_KEYS).orderBy("test_date")
    exceeds_gap = (
        datediff("test_date", lag("test_date").over(window)) > EPISODE_GAP_DAYS
    )
    return (
        daily_counts.groupBy(*SERIES_KEYS, "test_date")
        .agg(*sum_columns("tests"))
        .withColumn("episode", count_if(exceeds_gap).over(window))
        .groupBy(*SERIES_KEYS, "episode")
        .agg(
            F.min("test_date").alias("start_date"),
            F.max("test_date").alias("end_date"),
            count("*").alias("error_days"),
            *sum_columns("tests"),
            collect_list(struct("test_date", "tests")).alias("days"),
        )
        .drop("episode")
    )
