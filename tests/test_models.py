"""Test the fitted models for holdout accuracy, data leakage and expected invariants."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from labqc import schemas
from labqc.operators.totals import count_tests_by_code_set
from labqc.plans.analysis.sites import aggregate_site_months
from labqc.plans.models import (
    fault_categories,
    instrument_profiles,
    plate_anomalies,
    plate_risk,
    site_assay,
    site_volume,
)
from labqc.sources.tables import Tables
from tests import brute_force
from tests.support import (
    assert_same_rows,
    day,
    make_dataframe,
    read_rows,
    collect_tuples,
)


def assert_margins_match(fit):
    assert (fit[["site_rate", "assay_factor"]] >= 0).all(axis=None)
    assert list(fit.fitted) == pytest.approx(
        list(fit.wells * fit.site_rate * fit.assay_factor)
    )
    assert (fit.wells * fit.assay_factor).sum() == pytest.approx(fit.wells.sum())
    for key in ("supplier_site_id", "test_type_id"):
        margins = fit.groupby(key).sum()
        assert list(margins.fitted) == pytest.approx(
            list(margins.failed), rel=1e-3, abs=1e-2
        )


def test_effects_reproduce_every_site_and_assay_total(spark, data_dir):
    instruments_by_id = brute_force.deduplicate_lookup(
        read_rows(data_dir, schemas.INSTRUMENTS), "instrument_id"
    )
    cells = defaultdict(list)
    for well in read_rows(data_dir, schemas.PLATE_FEED):
        site_id = instruments_by_id.get(well["instrument_id"], {}).get(
            "supplier_site_id"
        )
        cells[site_id, well["test_type_id"]].append(brute_force.fails(well))
    effects_df = site_assay.site_assay_effects(spark, data_dir)
    expected = [
        (*key, len(fails), sum(fails))
        for key, fails in cells.items()
        if None not in key
    ]
    assert_same_rows([row[:4] for row in collect_tuples(effects_df)], expected)
    assert_margins_match(effects_df.toPandas())


@pytest.mark.parametrize(
    "cells",
    [
        pytest.param([(1, 1, 50, 0), (2, 1, 5, 0), (2, 2, 9, 0)], id="nothing fails"),
        pytest.param([(1, 1, 50, 5), (2, 2, 9, 3), (3, 3, 7, 0)], id="unconnected"),
        pytest.param(
            [(1, 1, 90, 40), (1, 2, 900, 0), (2, 2, 50, 30)], id="no finite optimum"
        ),
        pytest.param(
            [
                (n, n + step, 9000 if step else 9, 1 + n * 99 * step)
                for n in range(5)
                for step in (0, 1)
            ],
            id="weakly linked chain",
        ),
    ],
)
def test_fit_effects_converges_on_edge_cases(spark, cells):
    schema = "supplier_site_id bigint, test_type_id bigint, wells bigint, failed bigint"
    assert_margins_match(
        site_assay.fit_effects(spark.createDataFrame(cells, schema)).toPandas()
    )


def test_plate_risk_is_calibrated_and_ranks_held_out_plates(spark, large_dir, tmp_path):
    scored_pdf = plate_risk.predict_plate_failure(
        spark, large_dir, str(tmp_path)
    ).toPandas()
    n_positive = scored_pdf.is_bad.sum()
    n_negative = (~scored_pdf.is_bad).sum()
    positive_rank_sum = scored_pdf.risk.rank()[scored_pdf.is_bad].sum()
    roc_auc = (positive_rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )
    assert roc_auc > 0.68
    assert scored_pdf.risk.mean() == pytest.approx(scored_pdf.is_bad.mean(), abs=0.03)
    assert (tmp_path / "plate_risk_model" / "metadata").exists()


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_every_held_out_plate_gets_a_risk_score(spark, data_dir):
    cutoff_date, expected = day("2023-02-01"), []
    for plate, wells in brute_force.group_wells_by_plate(
        read_rows(data_dir, schemas.PLATE_FEED)
    ).items():
        instrument_id = wells[0]["instrument_id"]
        test_date = wells[0]["test_date"]
        if instrument_id is not None and test_date and test_date >= cutoff_date:
            is_bad = sum(map(brute_force.fails, wells)) * 10 >= len(wells)
            expected.append((plate, instrument_id, test_date, is_bad))
    scored_rows = plate_risk.predict_plate_failure(
        spark, data_dir, first_day=cutoff_date
    ).collect()
    assert_same_rows([row[:4] for row in scored_rows], expected)
    assert all(0 < row.risk < 1 for row in scored_rows)


def test_plate_risk_has_no_target_or_temporal_leakage(spark, tmp_path):
    def score_target_plate(target_errors, future_errors):
        def make_well(record_id, days, error_count):
            test_date = date(2024, 1, 1) + timedelta(days)
            values = {
                "instrument_id": "A",
                "test_date": test_date,
                "error_count": error_count,
            }
            return {"test_record_id": record_id, **values}

        wells = [make_well(f"old {n}|1", n, int(n % 20 < 8)) for n in range(70)]
        # The plate's first row has its latest date, and one of its other rows predates the cutoff.
        wells += [make_well(f"it|{days}", days, target_errors) for days in (70, 69, 50)]
        wells += [make_well(f"new {n}|1", n, future_errors) for n in range(70, 75)]
        wells_df = make_dataframe(spark, schemas.PLATE_FEED, wells)
        scored_df = plate_risk.train_and_score(
            wells_df, date(2024, 3, 1), str(tmp_path / "model")
        )
        return scored_df.where("plate = 'it'").first().risk

    assert score_target_plate(0, 0) == pytest.approx(score_target_plate(1, 1), abs=1e-9)


def instrument_code_counts(data_dir):
    code_sets_by_instrument = defaultdict(list)
    for sample in read_rows(data_dir, schemas.SAMPLE_FEED):
        if (
            sample["instrument_id"] is not None
            and sample["error_code_list"] is not None
        ):
            code_sets_by_instrument[sample["instrument_id"]].append(
                brute_force.codes_of(sample)
            )
    return {
        instrument_id: (
            len(code_sets),
            Counter(code for codes in code_sets for code in codes),
        )
        for instrument_id, code_sets in code_sets_by_instrument.items()
        if len(code_sets) >= 10
    }


def test_instrument_clusters_have_low_inertia_and_exact_centroid_distances(
    spark, data_dir
):
    code_counts = instrument_code_counts(data_dir)
    result = instrument_profiles.cluster_instruments(spark, data_dir).toPandas()
    result = result.set_index("instrument_id").sort_index()
    assert dict(result.failed_tests) == {
        key: n_tests for key, (n_tests, _) in code_counts.items()
    }
    profiles = pd.DataFrame(
        [code_counts[key][1] for key in result.index], result.index
    ).fillna(0)
    profiles = profiles.div(profiles.sum(axis=1), axis=0)
    centroids = profiles.groupby(result.cluster_no).transform("mean")
    distances = np.linalg.norm(profiles - centroids, axis=1)
    assert list(result.cluster_no.unique()) == list(range(1, min(6, len(result)) + 1))
    assert list(result.centre_distance) == pytest.approx(
        list(distances), rel=1e-9, abs=1e-12
    )
    assert (distances**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_instrument_clusters_do_not_depend_on_partitioning(
    spark, medium_dir, spark_settings
):
    baseline = collect_tuples(
        instrument_profiles.cluster_instruments(spark, medium_dir)
    )
    spark_settings("spark.sql.shuffle.partitions", "3")
    mixes_df = instrument_profiles.compute_code_mixes(
        Tables(spark, medium_dir).samples.repartition(5)
    )
    assert_same_rows(
        instrument_profiles.cluster_by_code_mix(mixes_df.repartition(4)), baseline
    )


def test_inferred_models_beat_majority_class_baseline(spark, medium_dir):
    rows = instrument_profiles.infer_instrument_model(spark, medium_dir).collect()
    code_counts = instrument_code_counts(medium_dir)
    assert_same_rows(
        [row[:2] for row in rows], [(key, n) for key, (n, _) in code_counts.items()]
    )
    label_counts = Counter(row.registered_model for row in rows if row.registered_model)
    assert all(
        row.predicted_model in label_counts and 0 <= row.confidence <= 1 for row in rows
    )
    n_correct = sum(row.predicted_model == row.registered_model for row in rows)
    assert n_correct > 1.5 * max(label_counts.values())


@pytest.mark.parametrize(
    ("fleet", "expected"),
    [
        (
            [("A", "x"), ("A", "x"), ("B", "y"), ("B", "y"), ("C", "y"), (None, "x")],
            "AABBBA",
        ),
        ([("A", "x"), ("B", "y"), (None, "z")], "BAA"),
        ([("A", "x"), (None, "z")], [None, "A"]),
        ([], []),
    ],
)
def test_instrument_model_inference_excludes_own_label(spark, fleet, expected):
    samples = [
        {"instrument_id": n, "error_code_list": code}
        for n, (_, code) in enumerate(fleet)
    ]
    instruments = [
        {"instrument_id": str(n), "instrument_model": m}
        for n, (m, _) in enumerate(fleet)
    ]
    mixes_df = instrument_profiles.compute_code_mixes(
        make_dataframe(spark, schemas.SAMPLE_FEED, samples * 10)
    )
    predictions_df = instrument_profiles.infer_models(
        mixes_df, make_dataframe(spark, schemas.INSTRUMENTS, instruments)
    )
    rows = sorted(predictions_df.collect())
    assert [row.predicted_model for row in rows] == list(expected)
    assert all(
        (row.confidence is None) == (row.predicted_model is None) for row in rows
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    monthly_df = aggregate_site_months(tables.wells, tables.samples, tables.instruments)
    volumes = Counter(
        {(site, month): n for site, month, n, _ in collect_tuples(monthly_df)}
    )
    forecast = site_volume.forecast_site_volume(spark, medium_dir).collect()
    sites = {
        site
        for site, month in volumes
        if site is not None and month < date(2024, 10, 1)
    }
    targets = [(site, date(2024, month, 1)) for site in sites for month in (10, 11, 12)]
    assert_same_rows(
        [row[:3] for row in forecast], [(*key, volumes[key]) for key in targets]
    )
    naive_error = sum(
        abs(volumes[s, m] - volumes[s, m.replace(year=2023)]) for s, m in targets
    )
    assert (
        sum(abs(row.actual_tests - row.forecast_tests) for row in forecast)
        < 0.9 * naive_error
    )
    history_df = monthly_df.where(col("month_start") < date(2024, 10, 1))
    history_only_forecast_df = site_volume.forecast_volumes(
        history_df, date(2024, 10, 1)
    )
    assert_same_rows(
        history_only_forecast_df,
        [(*row[:2], 0, row.forecast_tests) for row in forecast],
    )


def test_forecast_is_flat_for_steady_site_and_decays_for_inactive_site(spark):
    history = [(1, date(2024, month, 1), 40) for month in range(6, 10)]
    history += [
        (2, date(2023, 1, 1), 40),
        (3, date(2024, 10, 1), 40),
        (None, date(2024, 1, 1), 40),
    ]
    monthly_df = spark.createDataFrame(
        history, "supplier_site_id long, month_start date, tests long"
    )
    forecast_df = site_volume.forecast_volumes(monthly_df, date(2024, 10, 1), horizon=1)
    forecast_by_site = {
        row.supplier_site_id: row.forecast_tests for row in forecast_df.collect()
    }
    assert forecast_by_site == {1: pytest.approx(40), 2: pytest.approx(0, abs=1)}


def test_injected_anomalies_rank_highest_with_correct_reason(spark):
    rng = random.Random(2)
    failures = {
        f"usual {n}": {rng.randrange(3, 97): rng.choice("ab")} for n in range(200)
    }
    failures["clean"] = {}
    failures["failures"] = dict.fromkeys(range(3, 60, 2), "a")
    failures["controls"] = {1: "a"}
    failures["positions"] = dict.fromkeys(range(50, 54), "a")
    failures["codes"] = {9: "never seen before"}
    wells = [
        {
            "test_record_id": f"{plate}|{position}",
            "is_control_test": position < 3,
            "error_type_id": codes.get(position),
            "error_count": int(position in codes),
        }
        for plate, codes in failures.items()
        for position in range(1, 97)
    ]
    instruments_df = make_dataframe(spark, schemas.INSTRUMENTS, [])
    scored_df = plate_anomalies.score_anomalies(
        make_dataframe(spark, schemas.PLATE_FEED, wells), instruments_df
    )
    rows = {
        row.plate: row
        for row in plate_anomalies.add_review_rank(scored_df, 4).collect()
    }
    review_reasons = {
        plate: row.reason for plate, row in rows.items() if row.queue_place
    }
    assert review_reasons == {signal: signal for signal in plate_anomalies.SIGNALS}
    assert (
        rows["failures"].queue_place,
        rows["clean"].score,
        rows["clean"].reason,
    ) == (1, 0, None)


def test_every_plate_with_an_id_gets_a_finite_anomaly_score(spark, data_dir):
    rows = plate_anomalies.unusual_plates(spark, data_dir).collect()
    plates = brute_force.group_wells_by_plate(read_rows(data_dir, schemas.PLATE_FEED))
    assert sorted(row.plate for row in rows) == sorted(plates)
    assert all(0 <= row.score < math.inf for row in rows)


def test_cooccurrence_categories_transfer_across_suppliers(spark):
    systems = [("lamp", "lens"), ("pump", "valve"), ("belt", "motor")]
    parts = [part for system in systems for part in system]
    faults = ("stuck", "worn", "loose")
    catalogue = [
        {
            "error_type_id": f"{part}-{fault}",
            "supplier_id": supplier,
            "error_type_description": f"{part} {fault}",
        }
        for supplier in (1000, 2000)
        for part in parts
        for fault in faults
    ]
    code_lists = [
        f"{a}-{x},{b}-{y}" for a, b in systems for x in faults for y in faults
    ] * 10
    samples_df = make_dataframe(
        spark, schemas.SAMPLE_FEED, [{"error_code_list": text} for text in code_lists]
    )
    error_types_df = make_dataframe(spark, schemas.ERROR_TYPES, catalogue)
    rows = fault_categories.categorise_codes(
        error_types_df, count_tests_by_code_set(samples_df), 3
    ).collect()
    assert len(rows) == len(catalogue)
    for row in rows:
        system = systems[row.category_no - 1]
        assert row.error_code.startswith(system)
        assert row.label.startswith(", ".join(system))


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_category_rates_count_each_failed_test_once_per_category(spark, data_dir):
    rows = fault_categories.error_code_categories(spark, data_dir).collect()
    categories = defaultdict(
        int, {(row.feed, row.error_code): row.category_no for row in rows}
    )
    wells, samples = (read_rows(data_dir, feed) for feed in schemas.FEED_COLUMNS)
    plate_counts = Counter(
        categories["plate", w["error_type_id"]] for w in wells if brute_force.fails(w)
    )
    sample_counts = Counter()
    for sample in samples:
        sample_counts.update(
            {categories["sample", code] for code in brute_force.codes_of(sample)}
        )
    rates_df = fault_categories.shared_error_categories(spark, data_dir)
    metric_columns = ["plate_failed", "plate_rate", "sample_failed", "sample_rate"]
    assert_same_rows(
        rates_df.select("category_no", *metric_columns),
        [
            (
                n,
                plate_counts[n],
                plate_counts[n] / len(wells),
                sample_counts[n],
                sample_counts[n] / len(samples),
            )
            for n in set(categories.values())
        ],
    )
