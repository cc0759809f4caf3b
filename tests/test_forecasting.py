"""Test models against NumPy least squares on full tables, and forecasts on held-out readings."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from meterspark.operators.covariance import least_squares_by_group
from meterspark.plans.datasets.combining import hourly_weather
from meterspark.plans.forecasting import queries
from meterspark.plans.forecasting.linear import LINEAR_FEATURES
from meterspark.plans.forecasting.load_shapes import cluster_profiles
from meterspark.plans.forecasting.model import ForecastModel
from meterspark.sources.storage import Location, materialize
from meterspark.sources.tables import Tables
from tests.odd_tables import generate_edge_case_rows
from tests.support import (
    assert_same_rows,
    frame,
    run_reference_sql,
    collect_sorted_tuples,
    write_tables,
)

METER_KEY = ["building_id", "meter_type"]


def get_time_cutoff(data_dir):
    return run_reference_sql("time_cutoff", data_dir)[0][0].as_py()


def build_design_matrix(pdf):
    return np.column_stack([np.ones(len(pdf)), pdf[list(LINEAR_FEATURES)]])


def rmse(design_matrix, coefficients, labels):
    return np.sqrt(np.mean((design_matrix @ coefficients - labels) ** 2))


def least_squares_rmse(design_matrix, labels):
    return rmse(design_matrix, np.linalg.lstsq(design_matrix, labels)[0], labels)


def test_meter_temperature_models(spark, data_dir):
    train_pdf = (
        run_reference_sql("combine_train", data_dir)
        .to_pandas()
        .dropna(subset="air_temperature")
    )
    groups = train_pdf[train_pdf.meter_reading >= 0].groupby(METER_KEY)
    models = collect_sorted_tuples(queries.meter_temperature_models(spark, data_dir))
    assert [model[:3] for model in models] == [
        (*key, n) for key, n in groups.size().items() if n >= 48
    ]
    for building_id, meter_type, _, *coefficients, model_rmse in models:
        meter_pdf = groups.get_group((building_id, meter_type))
        temp_delta = meter_pdf.air_temperature - 18
        design_matrix = np.column_stack(
            [np.ones(len(meter_pdf)), (-temp_delta).clip(0), temp_delta.clip(0)]
        )
        assert model_rmse == pytest.approx(
            least_squares_rmse(design_matrix, meter_pdf.meter_reading), abs=1e-4
        )
        assert model_rmse == pytest.approx(
            rmse(design_matrix, coefficients, meter_pdf.meter_reading), abs=1e-4
        )


def test_constant_and_collinear_features_get_zero_coefficients(spark):
    rows = [("dependent", n / 10, 3 - n / 5, 1 + n) for n in range(9)]
    rows += [("constant", 0.1, n, 2 * n) for n in range(9)] + [("single", 1, 2, 3)]
    df = frame(spark, rows, "name string, a double, b double, y double")
    fits = collect_sorted_tuples(least_squares_by_group(df, ["name"], ["a", "b"], "y"))
    expected = [(9, 0, 0, 2, 0), (9, 1, 10, 0, 0), (1, 3, 0, 0, 0)]
    np.testing.assert_allclose([fit[1:] for fit in fits], expected, atol=1e-6)


def assert_valid_forecast(forecast):
    assert np.isfinite(forecast.prediction).all()
    assert (forecast.prediction >= 0).all()
    assert (
        forecast.groupby([*METER_KEY, "ts"], dropna=False).prediction.nunique() == 1
    ).all()


def test_save_load_round_trip_preserves_predictions(spark, odd_dir, tmp_path):
    readings_df, buildings_df, weather_df = Tables(spark, odd_dir).inputs()
    inputs = readings_df, buildings_df, materialize(hourly_weather(weather_df))
    trained_model = ForecastModel.fit(*inputs)
    location = Location(spark, tmp_path) / "model"
    trained_model.save(location)
    models = trained_model, ForecastModel.load(location)
    assert_same_rows(
        *[
            model.predict(*inputs).select(*METER_KEY, "ts", "prediction")
            for model in models
        ]
    )


def test_load_shape_clusters(spark, data_dir):
    train_pdf = run_reference_sql("combine_train", data_dir).to_pandas()
    train_pdf = train_pdf[
        (train_pdf.meter_type == "electricity") & (train_pdf.meter_reading > 0)
    ]
    hourly_means = (
        np.log1p(train_pdf.meter_reading)
        .groupby([train_pdf.building_id, train_pdf.hour])
        .mean()
        .unstack()
        .dropna()
    )
    result = (
        queries.load_shape_clusters(spark, data_dir).orderBy("building_id").toPandas()
    )
    profiles = np.stack(result.profile)
    assert list(result.building_id) == list(hourly_means.index)
    np.testing.assert_allclose(
        profiles, hourly_means.sub(hourly_means.mean(axis=1), axis=0), atol=1e-9
    )

    centroids = pd.DataFrame(profiles).groupby(result.cluster_id).mean()
    assert set(centroids.index) <= set(range(5))
    assigned_sq_dist = (
        (profiles - centroids.loc[result.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((profiles[:, None] - centroids.to_numpy()) ** 2).sum(axis=2).min(axis=1)
    )
    np.testing.assert_allclose(result.squared_distance, assigned_sq_dist, atol=1e-9)
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-9).mean() >= 0.95
    assert (
        assigned_sq_dist.sum() <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_single_building_forms_one_cluster(spark):
    profiles_df = frame(
        spark, [(1, [0.5, -0.5] * 12)], "building_id long, profile array<double>"
    )
    assert collect_sorted_tuples(cluster_profiles(profiles_df).drop("profile")) == [
        (1, 0, 0)
    ]


@pytest.mark.parametrize(
    "job",
    [
        queries.meter_temperature_models,
        queries.load_shape_clusters,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_predicts_zero_for_all_test_rows_without_training_data(spark, tmp_path):
    rows = generate_edge_case_rows()["readings_test"]
    forecast_df = queries.predict_test_readings(
        spark, write_tables(tmp_path, readings_test=rows)
    )
    assert forecast_df.where(col("prediction") == 0).count() == len(rows)


def test_clustering_raises_when_not_converged(spark):
    points = np.random.default_rng(0).normal(size=(300, 24)).tolist()
    profiles_df = frame(
        spark, enumerate(points), "building_id long, profile array<double>"
    )
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_profiles(profiles_df, max_iterations=2)
