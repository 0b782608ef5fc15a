"""Cluster sample analysers and infer their models from their error code distributions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    lit,
    log,
    log1p,
    struct,
    when,
    zeroifnull,
)

from labqc.functions.rates import sample_failed
from labqc.operators.lookups import with_model_and_site
from labqc.operators.ordering import first_per_key
from labqc.operators.slots import explode_first_slots
from labqc.operators.totals import counts
from labqc.operators.vectors import (
    assign_clusters,
    compute_centroid_distances,
    l1_normalise,
)
from labqc.sources.tables import Tables
from labqc.sources.workspace import pin

# Weight of the fleet-wide prior that smooths each model's code distribution, so that rare codes
# are not overweighted.
SMOOTHING_WEIGHT = 300


def compute_code_mixes(samples: DataFrame, min_failed_tests: int = 10) -> DataFrame:
    """Count ``tests`` per instrument and code, for instruments with enough ``failed_tests``."""
    failures = samples.filter(sample_failed() & col("instrument_id").isNotNull())
    # Every failed test populates the first slot, so one scan of the feed gives both counts.
    code_counts = pin(
        explode_first_slots(failures)
        .groupBy("instrument_id", "error_code")
        .agg(count("*").alias("tests"), *counts(leading=col("name") == "a"))
    )
    totals = code_counts.groupBy("instrument_id").agg(
        F.sum("leading").alias("failed_tests")
    )
    eligible_instruments = totals.filter(col("failed_tests") >= min_failed_tests)
    return pin(code_counts.join(eligible_instruments, "instrument_id").drop("leading"))


def cluster_by_code_mix(code_counts: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Cluster instruments by error code distribution and add each one's centroid distance."""
    vectors = code_counts.select("instrument_id", "error_code", "tests").toDF(
        "item", "feature", "weight"
    )
    profiles = pin(l1_normalise(vectors))
    distances = compute_centroid_distances(
        profiles, pin(assign_clusters(profiles, num_clusters))
    )
    return (
        code_counts.select("instrument_id", "failed_tests")
        .distinct()
        .join(distances.withColumnRenamed("item", "instrument_id"), "instrument_id")
    )


def infer_models(code_counts: DataFrame, instruments: DataFrame) -> DataFrame:
    """Predict each instrument's model with naive Bayes trained on all *other* registered ones.

    The classifier consists only of sums per model and code, so leave-one-out is a subtraction.
    An instrument that shares no code with any other falls back to the most common model among
    the other instruments.
    """
    enriched_counts = with_model_and_site(code_counts, instruments)
    code_weights = enriched_counts.select(
        "instrument_id",
        "failed_tests",
        col("instrument_model").alias("registered_model"),
        "error_code",
        # Log-scale the counts, because one persistent fault raises the same code repeatedly.
        log1p("tests").alias("weight"),
    )
    instrument_totals = pin(
        code_weights.groupBy("instrument_id", "failed_tests", "registered_model").agg(
            F.sum("weight").alias("own_weight")
        )
    )
    model_totals = (
        instrument_totals.filter(col("registered_model").isNotNull())
        .groupBy(col("registered_model").alias("model"))
        .agg(count("*").alias("members"), F.sum("own_weight").alias("model_weight"))
    )
    candidates = (
        _compute_code_scores(code_weights)
        .join(instrument_totals, "instrument_id")
        .join(model_totals, "model")
    )
    predicted = coalesce("model", _leave_one_out_mode(model_totals))
    return instrument_totals.join(
        _select_most_likely_models(candidates), "instrument_id", "left"
    ).select(
        "instrument_id",
        "failed_tests",
        "registered_model",
        predicted.alias("predicted_model"),
        when(predicted.isNotNull(), zeroifnull("confidence")).alias("confidence"),
    )


def _leave_one_out(total: Column, contribution: Column, model: Column) -> Column:
    return total - when(model == col("registered_model"), contribution).otherwise(0)


def _compute_code_scores(code_weights: DataFrame) -> DataFrame:
    """Compute ``code_score`` per instrument and candidate model.

    Only codes that another instrument of that model also raised contribute to the score.
    """
    total_weight = code_weights.agg(F.sum("weight")).scalar()
    fleet_code_weights = code_weights.groupBy("error_code").agg(
        F.sum("weight").alias("fleet_weight")
    )
    model_code_weights = (
        code_weights.filter(col("registered_model").isNotNull())
        .groupBy(col("registered_model").alias("model"), "error_code")
        .agg(count("*").alias("raisers"), F.sum("weight").alias("code_weight"))
        .join(fleet_code_weights, "error_code")
        .withColumn("top_up", SMOOTHING_WEIGHT * col("fleet_weight") / total_weight)
    )
    peer_weight = _leave_one_out(col("code_weight"), col("weight"), col("model"))
    return (
        code_weights.join(model_code_weights, "error_code")
        .filter(_leave_one_out(col("raisers"), lit(1), col("model")) > 0)
        .groupBy("instrument_id", "model")
        .agg(
            F.sum(col("weight") * log1p(peer_weight / col("top_up"))).alias(
                "code_score"
            )
        )
    )


def _select_most_likely_models(candidates: DataFrame) -> DataFrame:
    """Return each instrument's most likely ``model``, with its posterior as ``confidence``."""
    peer_count = _leave_one_out(col("members"), lit(1), col("model"))
    peer_weight = _leave_one_out(col("model_weight"), col("own_weight"), col("model"))
    log_likelihood = col("code_score") - col("own_weight") * log(
        peer_weight + SMOOTHING_WEIGHT
    )
    score = log(peer_count) + log_likelihood
    instrument_window = Window.partitionBy("instrument_id")
    posteriors = (
        # Round to six decimals so that floating-point summation order cannot break ties.
        candidates.withColumn("score", score.cast("decimal(24,6)"))
        .withColumn("odds", exp(col("score") - F.max("score").over(instrument_window)))
        .withColumn("confidence", col("odds") / F.sum("odds").over(instrument_window))
        .select("instrument_id", "model", "confidence")
    )
    return first_per_key(
        posteriors, ["instrument_id"], struct(-col("confidence"), "model")
    )


def _leave_one_out_mode(model_totals: DataFrame) -> Column:
    """Return the most common model among the other instruments, always one of the overall top two."""
    mode = lit(None).cast("string")
    previous_count = lit(0)
    for row in model_totals.orderBy(desc("members"), "model").take(2):
        peer_count = _leave_one_out(lit(row.members), lit(1), lit(row.model))
        mode = when(peer_count > previous_count, row.model).otherwise(mode)
        previous_count = peer_count
    return mode


def cluster_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sample analysers by error code distribution to find shared failure modes."""
    return cluster_by_code_mix(compute_code_mixes(Tables(spark, data_dir).samples))


def infer_instrument_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sample analyser's model from its codes to classify unregistered instruments."""
    tables = Tables(spark, data_dir)
    return infer_models(compute_code_mixes(tables.samples), tables.instruments)
