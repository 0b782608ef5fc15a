"""Predict the probability of a bad plate from data available before its test date.

The model is a logistic regression on the instrument's failure rates over several lookback windows,
together with the plate's assay and country.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    log,
    to_json,
    unix_date,
    when,
    zeroifnull,
)

from labqc.functions.rates import is_bad_plate
from labqc.operators.joins import join_derived
from labqc.operators.totals import (
    filter_with_instrument_and_date,
    aggregate_plate_partials,
    sum_columns,
    merge_plate_partials,
)
from labqc.sources.storage import Storage
from labqc.sources.tables import Tables
from labqc.sources.workspace import pin, resolve_output_dir

TRAINING_CUTOFF = date(2024, 7, 1)
PLATE_ATTRIBUTE_COLUMNS = ("instrument_id", "test_type_id", "country_code", "test_date")
LOOKBACK_DAYS = (7, 28, 91, 728)
RATE_FEATURES = tuple(f"rate_{days}d" for days in LOOKBACK_DAYS)
# Pseudo-count and failure rate of the smoothing prior; short histories shrink towards this rate.
PRIOR_WELLS, PRIOR_RATE = 100, 0.05
CATEGORICAL_FEATURES = {"assay": "test_type_id", "country": "country_code"}
# The variance of the normal prior on each coefficient; rare assays and countries stay near zero.
COEFFICIENT_VARIANCE = 0.05
_COUNTS = [(metric, days) for days in LOOKBACK_DAYS for metric in ("wells", "failed")]


def build_plate_features(partials: DataFrame) -> DataFrame:
    """Build the features and ``is_bad`` label for each plate with an instrument and a date.

    ``partials`` is the output of :func:`~labqc.operators.totals.aggregate_plate_partials` grouped
    by ``PLATE_ATTRIBUTE_COLUMNS``. Each rate covers the instrument's wells on earlier days,
    excluding those that belong to the plate itself.
    """
    plates = filter_with_instrument_and_date(
        merge_plate_partials(partials, PLATE_ATTRIBUTE_COLUMNS)
    )
    valid_partials = filter_with_instrument_and_date(partials)
    plates_with_history = plates.join(
        _aggregate_plate_history(plates, valid_partials), "plate", "left"
    )
    instrument_history = _aggregate_instrument_history(valid_partials)
    return join_derived(
        plates_with_history, instrument_history, ["instrument_id", "test_date"]
    ).select(
        "plate",
        *PLATE_ATTRIBUTE_COLUMNS,
        is_bad_plate().alias("is_bad"),
        *map(_log_relative_rate, LOOKBACK_DAYS, RATE_FEATURES),
        # Encode as JSON so that null is treated as its own category.
        *(
            to_json(array(column)).alias(name)
            for name, column in CATEGORICAL_FEATURES.items()
        ),
    )


def _aggregate_instrument_history(partials: DataFrame) -> DataFrame:
    instrument_window = Window.partitionBy("instrument_id").orderBy(
        unix_date("test_date")
    )
    rolling_totals = [
        F.sum(metric)
        .over(instrument_window.rangeBetween(-days, -1))
        .alias(f"{metric}_{days}d")
        for metric, days in _COUNTS
    ]
    daily_totals = partials.groupBy("instrument_id", "test_date").agg(
        *sum_columns("wells", "failed")
    )
    return daily_totals.select("instrument_id", "test_date", *rolling_totals)


def _aggregate_plate_history(plates: DataFrame, partials: DataFrame) -> DataFrame:
    plate_dates = plates.select(
        "plate", "instrument_id", col("test_date").alias("plate_date")
    )
    age_days = datediff("plate_date", "test_date")
    totals = [
        F.sum(when(age_days <= days, col(metric))).alias(f"own_{metric}_{days}d")
        for metric, days in _COUNTS
    ]
    earlier_partials = partials.join(plate_dates, ["plate", "instrument_id"]).filter(
        age_days > 0
    )
    return earlier_partials.groupBy("plate").agg(*totals)


def _log_relative_rate(days: int, name: str) -> Column:
    well_count, failed_count = (
        zeroifnull(f"{metric}_{days}d") - zeroifnull(f"own_{metric}_{days}d")
        for metric in ("wells", "failed")
    )
    return log(
        (failed_count / PRIOR_RATE + PRIOR_WELLS) / (well_count + PRIOR_WELLS)
    ).alias(name)


def train_risk_model(features: DataFrame) -> PipelineModel:
    """Fit the model on the output of :func:`build_plate_features` for historical plates.

    Plates from the same instrument and day mostly share features, so identical rows are aggregated
    into one weighted example. This keeps the cost of the iterative fit roughly independent of the
    number of plates.
    """
    feature_cols = [*RATE_FEATURES, *CATEGORICAL_FEATURES]
    # One synthetic example per class, with no history, keeps the fit defined for any training set.
    synthetic_examples = features.sparkSession.range(2, numPartitions=1).select(
        col("id").cast("double").alias("label")
    )
    examples = pin(
        features.withColumn("label", col("is_bad").cast("double"))
        .unionByName(synthetic_examples, allowMissingColumns=True)
        .fillna(
            {
                **dict.fromkeys(RATE_FEATURES, 0.0),
                **dict.fromkeys(CATEGORICAL_FEATURES, "none"),
            }
        )
        .groupBy(*feature_cols, "label")
        .agg(count("*").alias("plates"))
        .sortWithinPartitions(*feature_cols, "label")
    )
    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL_FEATURES]
        for suffix in ("number", "flags")
    )
    # Each category gets its own coefficient; unseen categories have no effect.
    encoders = [
        StringIndexer(
            inputCols=list(CATEGORICAL_FEATURES),
            outputCols=index_cols,
            handleInvalid="keep",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(
            inputCols=[*RATE_FEATURES, *one_hot_cols], outputCol="features"
        ),
    ]
    (plate_count,) = examples.agg(*sum_columns("plates")).first()
    regression = LogisticRegression(
        weightCol="plates",
        regParam=1 / (COEFFICIENT_VARIANCE * plate_count),
        standardization=False,
        tol=1e-5,
    )
    return Pipeline(stages=[*encoders, regression]).fit(examples)


def score_plates(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Return each plate's predicted ``risk`` alongside its actual ``is_bad`` label."""
    risk = vector_to_array(col("probability"))[1].alias("risk")
    return model.transform(features).select(
        "plate", "instrument_id", "test_date", "is_bad", risk
    )


def train_and_score(wells: DataFrame, first_day: date, model_dir: str) -> DataFrame:
    """Train on the wells before ``first_day``, save the model, and score later plates with it.

    A scored plate may have some wells dated before the cutoff. These are excluded from training.
    """
    partials = pin(aggregate_plate_partials(wells, PLATE_ATTRIBUTE_COLUMNS))
    scoring_features = pin(
        build_plate_features(partials).filter(col("test_date") >= first_day)
    )
    training_partials = partials.filter(col("test_date") < first_day).join(
        scoring_features, "plate", "anti"
    )
    with Storage(wells.sparkSession).replacing(model_dir) as staging_dir:
        train_risk_model(build_plate_features(pin(training_partials))).save(staging_dir)
    return score_plates(PipelineModel.load(model_dir), scoring_features)


def predict_plate_failure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_day: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the failure risk of new plates from historical ones, for maintenance planning."""
    model_dir = f"{resolve_output_dir(spark, output_dir)}/plate_risk_model"
    return train_and_score(Tables(spark, data_dir).wells, first_day, model_dir)
