"""Score plates for anomalies relative to their analyser model, to prioritise them for review.

Four signals are measured in nats against the baseline for the model. Because they share a unit,
they sum to a single score, and the largest is reported as the reason:

* ``failures``: more non-control wells failed than expected from the model's failure rate.
* ``controls``: the same for control wells.
* ``positions``: failed wells are adjacent more often than expected by chance.
* ``codes``: the plate raised codes that are rarer for the model than its typical code.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    broadcast,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    log,
    row_number,
    struct,
    transform,
    when,
    zeroifnull,
)

from labqc.functions.rates import ratio, well_failed
from labqc.functions.records import extract_plate_id, extract_well_position
from labqc.operators.joins import join_derived
from labqc.operators.lookups import with_model_and_site
from labqc.operators.totals import aggregate_plate_totals
from labqc.sources.tables import Tables
from labqc.sources.workspace import pin

MODEL = "instrument_model"
SIGNALS = ("failures", "controls", "positions", "codes")


def poisson_excess_score(observed: Column, expected: Column) -> Column:
    """Return the Poisson log-likelihood ratio if ``observed`` exceeds ``expected``, else 0."""
    log_likelihood_ratio = observed * log(ratio(observed, expected)) - (
        observed - expected
    )
    return greatest(when(observed > expected, log_likelihood_ratio), lit(0.0))


def score_anomalies(wells: DataFrame, instruments: DataFrame) -> DataFrame:
    """Return one row per plate ID with its four signals, total ``score`` and ``reason``."""
    plates = pin(_build_plate_features(wells, instruments))
    non_controls = col("wells") - col("controls")
    failed_non_controls = col("failed") - col("failed_controls")
    baseline_rates = plates.groupBy(MODEL).agg(
        ratio(F.sum(failed_non_controls), F.sum(non_controls)).alias("other_rate"),
        ratio(F.sum("failed_controls"), F.sum("controls")).alias("control_rate"),
    )
    num_positions = array_size("positions")
    next_positions = transform("positions", lambda position: position + 1)
    adjacent_pairs = array_size(array_intersect("positions", next_positions))
    signals = {
        "failures_score": poisson_excess_score(
            failed_non_controls, non_controls * col("other_rate")
        ),
        "controls_score": poisson_excess_score(
            col("failed_controls"), col("controls") * col("control_rate")
        ),
        "positions_score": poisson_excess_score(
            adjacent_pairs, num_positions * (num_positions - 1) / col("wells")
        ),
        "codes_score": zeroifnull("codes_score"),
    }
    top_signal = greatest(
        *(
            struct(col(f"{s}_score").alias("size"), lit(s).alias("name"))
            for s in SIGNALS
        )
    )
    return (
        join_derived(plates, baseline_rates, [MODEL])
        .join(_score_code_rarity(plates), "plate", "left")
        .withColumns(signals)
        .select(
            "plate", "instrument_id", MODEL, "test_date", "wells", "failed", *signals
        )
        .withColumn("score", sum(map(col, signals)))
        .withColumn("reason", when(col("score") > 0, top_signal["name"]))
    )


def add_review_rank(scored_plates: DataFrame, top_n: int = 100) -> DataFrame:
    """Rank the ``top_n`` highest positive scores in ``queue_place``, leaving the rest null."""
    scored_plates = pin(scored_plates)
    # Round to nine decimals so that floating-point summation order cannot break ties.
    sort_keys = [col("score").cast("decimal(27,9)").desc(), "plate"]
    # The limit bounds the size of both the unpartitioned window and the broadcast.
    top_plates = scored_plates.filter(col("score") > 0).orderBy(*sort_keys).limit(top_n)
    ranks = top_plates.select(
        "plate", row_number().over(Window.orderBy(*sort_keys)).alias("queue_place")
    )
    return scored_plates.join(broadcast(ranks), "plate", "left")


def _build_plate_features(wells: DataFrame, instruments: DataFrame) -> DataFrame:
    is_control = col("is_control_test")
    totals = aggregate_plate_totals(
        wells,
        ["instrument_id", "test_date"],
        controls=is_control,
        failed_controls=is_control & well_failed(),
    )
    failures = (
        wells.filter(well_failed() & col("test_record_id").isNotNull())
        .groupBy(extract_plate_id())
        .agg(
            collect_set(extract_well_position()).alias("positions"),
            collect_set("error_type_id").alias("codes"),
        )
    )
    return with_model_and_site(totals, instruments).join(failures, "plate", "left")


def _score_code_rarity(plates: DataFrame) -> DataFrame:
    """Sum, per plate, each code's surprisal in excess of the mean surprisal for the model."""
    plate_codes = plates.select("plate", MODEL, explode("codes").alias("code"))
    model_window = Window.partitionBy(MODEL)
    surprisal = -log("share")
    excess = surprisal - F.sum(col("share") * surprisal).over(model_window)
    rarity_scores = (
        plate_codes.groupBy(MODEL, "code")
        .count()
        .withColumn("share", col("count") / F.sum("count").over(model_window))
        .select(MODEL, "code", when(excess > 1e-9, excess).alias("rarity"))
    )
    scored_codes = join_derived(plate_codes, rarity_scores, [MODEL, "code"])
    return scored_codes.groupBy("plate").agg(F.sum("rarity").alias("codes_score"))


def unusual_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every plate against its model's baseline and rank the top anomalies for review."""
    tables = Tables(spark, data_dir)
    return add_review_rank(score_anomalies(tables.wells, tables.instruments))
