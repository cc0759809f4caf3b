"""Compare correlations and outlier scores with pandas and NumPy results on full tables."""

import numpy as np
import pandas as pd
import pytest

from meterspark.operators.correlation import correlate, correlate_with_lookup
from meterspark.operators.mahalanobis import (
    SingularCovarianceError,
    fit_baseline,
    trim_outliers,
)
from meterspark.plans.profiling.queries import correlation_matrix, lag_correlation
from meterspark.plans.quality.queries import (
    mahalanobis_scores,
    peel_outlier_meters,
    trimmed_mahalanobis,
)
from tests.support import (
    at,
    frame,
    run_reference_sql,
    collect_sorted_tuples,
    write_tables,
)

POINTS_SCHEMA = "x double, y double"


def assert_matches_pandas(result_df, input_pdf):
    matrices = result_df.toPandas().pivot(index="column_a", columns="column_b")
    values = input_pdf[list(matrices.index)].astype(float)
    not_null = values.notna().astype(int)
    np.testing.assert_array_equal(matrices["pair_count"], not_null.T @ not_null)
    np.testing.assert_allclose(
        matrices["correlation"], (values - values.median()).corr(), atol=1e-9
    )


@pytest.mark.parametrize(
    ("job", "size"), [(correlation_matrix, 11), (lag_correlation, 21)]
)
def test_correlation_jobs_match_pandas(spark, data_dir, job, size):
    result_df = job(spark, data_dir)
    assert result_df.count() == size * size
    assert_matches_pandas(
        result_df, run_reference_sql("wide_readings", data_dir).to_pandas()
    )


@pytest.mark.parametrize("job", [correlation_matrix, lag_correlation])
def test_empty_input_returns_null_correlations(spark, empty_dir, job):
    assert {row[2:] for row in collect_sorted_tuples(job(spark, empty_dir))} == {
        (0, None)
    }


def test_correlation_handles_large_offsets_and_pairwise_constant_columns(spark):
    rows = [
        (
            1e6 + n / 8,
            n * n if n < 30 else None,
            0.1 if n < 30 else n,
            1.0 if n == 0 else None,
        )
        for n in range(60)
    ]
    df = frame(
        spark, rows, "far double, half double, stuck double, once double, never double"
    )
    result_df = correlate(df.repartition(7), df.columns)
    assert_matches_pandas(result_df, df.toPandas())
    assert ("half", "stuck", 30, None) in collect_sorted_tuples(result_df)


def test_lookup_correlation_is_null_for_constant_measure(spark):
    facts_df = frame(
        spark,
        [(key, 0.1) for key in range(1, 9) for _ in range(key)],
        "key int, v double",
    )
    lookup_df = frame(
        spark, [(key, key / 3) for key in range(1, 9)], "key int, w double"
    )
    assert ("v", "w", 36, None) in collect_sorted_tuples(
        correlate_with_lookup(facts_df, "v", lookup_df, ["key"])
    )


def squared_mahalanobis_distances(points, baseline):
    deviations = points - baseline.mean(axis=0)
    return (deviations @ np.linalg.inv(np.cov(baseline.T)) * deviations).sum(axis=1)


def trim_outliers_brute_force(points, threshold):
    fits = []
    while len(fits) < 20 and (not fits or fits[-1][1]):
        is_outlier = squared_mahalanobis_distances(points, points) > threshold
        fits.append((len(points), is_outlier.sum(), *points.mean(axis=0)))
        points = points[~is_outlier]
    return fits


def get_vectors_and_baseline(pdf):
    log_features = np.log1p(
        pdf[["meter_reading", "square_feet"]].where(lambda values: values > -1)
    )
    vectors = pd.concat(
        [log_features, pdf[["air_temperature", "dew_temperature"]]], axis=1
    )
    return vectors.to_numpy(), vectors[pdf.is_clean].dropna().to_numpy()


def test_mahalanobis_scores_match_numpy(spark, data_dir):
    readings_pdf = run_reference_sql("wide_readings", data_dir).to_pandas()
    result = mahalanobis_scores(spark, data_dir).toArrow().to_pandas()
    expected = readings_pdf.assign(
        score=squared_mahalanobis_distances(*get_vectors_and_baseline(readings_pdf))
    )[result.columns]
    sorted_pdfs = [
        pdf.sort_values(list(result), ignore_index=True) for pdf in (result, expected)
    ]
    pd.testing.assert_frame_equal(*sorted_pdfs, rtol=1e-9)


def test_trimmed_mahalanobis_matches_brute_force(spark, data_dir):
    _, baseline = get_vectors_and_baseline(
        run_reference_sql("wide_readings", data_dir).to_pandas()
    )
    expected = [
        (n, *fit)
        for n, fit in enumerate(trim_outliers_brute_force(baseline, 18.47), start=1)
    ]
    np.testing.assert_allclose(
        collect_sorted_tuples(trimmed_mahalanobis(spark, data_dir)), expected, rtol=1e-9
    )


def test_trimming_removes_outliers_masked_by_larger_outliers(spark):
    points = np.random.default_rng(1).normal(size=(400, 2))
    points[:4, 0] = [1e9, 1e6, 1e3, 30]
    fits = trim_outliers(
        frame(spark, points.tolist(), POINTS_SCHEMA), ["x", "y"], 12.0, 20
    )
    result = [
        (baseline.row_count, dropped_count, *baseline.mean)
        for baseline, dropped_count in fits
    ]
    assert len(result) >= 5
    np.testing.assert_allclose(
        result, trim_outliers_brute_force(points, 12.0), rtol=1e-9
    )


def test_custom_covariance_preserves_baseline_mean(spark):
    baseline = fit_baseline(
        frame(spark, [(0, 0), (2, 0), (0, 2), (2, 2), (9,)], POINTS_SCHEMA), ["x", "y"]
    )
    points_df = frame(spark, [(1, 1), (2, 2), (3, 1), (1,)], POINTS_SCHEMA)
    scores = collect_sorted_tuples(
        points_df.select(
            baseline.distance(), baseline.with_covariance(np.eye(2)).distance()
        )
    )
    np.testing.assert_allclose(scores[:3], [(0, 0), (1.5, 2), (3, 4)], atol=1e-12)
    assert scores[3] == (None, None)
    with pytest.raises(ValueError, match="symmetric"):
        baseline.with_covariance(np.eye(3))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 2)],
        [(n, 0.1) for n in range(9)],
        [(n / 10, 3 * n + 1) for n in range(9)],
    ],
)
def test_singular_covariance_raises_error(spark, rows):
    with pytest.raises(SingularCovarianceError, match="singular"):
        fit_baseline(frame(spark, rows, POINTS_SCHEMA), ["x", "y"]).distance()


def test_outlier_meter_removal_matches_iterative_reference(spark, data_dir):
    readings_pdf = (
        run_reference_sql("marked_readings", data_dir)
        .to_pandas()
        .dropna(subset="meter_reading")
    )
    expected = {}
    for meter_type, remaining in readings_pdf.groupby("meter_type"):
        building_means = remaining.groupby("building_id").meter_reading.mean()
        expected |= {
            (meter_type, building): [pytest.approx(mean), None]
            for building, mean in building_means.items()
        }
        for round_number in range(1, len(building_means)):
            overall_mean = remaining.meter_reading.mean()
            is_outlier = remaining.building_id.map(building_means) > 4 * overall_mean
            if overall_mean <= 0 or not is_outlier.any():
                break
            for building in remaining.building_id[is_outlier].unique():
                expected[meter_type, building][1] = round_number
            remaining = remaining[~is_outlier]
    result = collect_sorted_tuples(peel_outlier_meters(spark, data_dir))
    assert {row[:2]: list(row[2:]) for row in result} == expected


def test_outlier_meter_removal_has_no_round_limit_and_stops_at_non_positive_mean(
    spark, tmp_path
):
    exponential_rows = [(n, 0, at(), 100.0 ** max(n, 0)) for n in range(-5, 13)]
    negative_mean_rows = [(1, 1, at(), -50.0), (2, 1, at(), 10.0)]
    result_df = peel_outlier_meters(
        spark,
        write_tables(tmp_path, readings_train=exponential_rows + negative_mean_rows),
    )
    removed_df = result_df.dropna().select(
        "meter_type", "building_id", "removed_in_round"
    )
    assert collect_sorted_tuples(removed_df) == [
        ("electricity", n, 13 - n) for n in range(1, 13)
    ]
