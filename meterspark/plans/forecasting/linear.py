"""Baselines and small, interpretable linear models."""

import operator
from datetime import datetime
from functools import reduce
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    sqrt,
    trunc,
    try_divide,
    var_pop,
    when,
)

from meterspark.functions.meters import is_known_meter
from meterspark.functions.numeric import degree_hours
from meterspark.functions.timestamps import date_of
from meterspark.operators.covariance import least_squares_by_group
from meterspark.operators.meters import join_building_metadata, decode_meter
from meterspark.operators.moments import collect_moments
from meterspark.operators.regression import fit_ridge_regression
from meterspark.plans.datasets.combining import join_weather
from meterspark.plans.datasets.splitting import half_conditions, half_name
from meterspark.plans.features.encoding import LABEL, labelled_rows
from meterspark.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    DOUBLE_ARRAY,
    METER_KEY,
    STRING,
    build_schema,
)
from meterspark.sources.storage import materialize
from meterspark.sources.summaries import create_summary_df

LINEAR_FEATURES = (
    "square_feet_log1p",
    "air_temperature",
    "dew_temperature",
    "wind_speed_sqrt",
    "hour_sin",
    "hour_cos",
    "is_weekend",
)
RIDGE_PENALTIES = (0.001, 0.1, 10.0)
FOLD_COUNT = 3
MIN_ROWS_PER_METER = 48

METER_TYPE_MODELS_SCHEMA = build_schema(
    meter_type=STRING,
    train_rows=BIGINT,
    holdout_rows=BIGINT,
    coefficients=DOUBLE_ARRAY,
    train_rmse=DOUBLE,
    holdout_rmse=DOUBLE,
)
BACKTEST_SCHEMA = build_schema(
    penalty=DOUBLE,
    fold_start=DATE,
    train_rows=BIGINT,
    test_rows=BIGINT,
    rmse=DOUBLE,
    is_best=BOOLEAN,
)


def compute_baseline_errors(readings: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Compute the holdout RMSLE of predicting the training mean per meter type and per meter.

    The MSE of a constant prediction is the variance plus the squared bias, so one aggregation per
    meter covers both baselines and the readings are never joined.
    """
    train_label, holdout_label = [
        when(in_split, col(LABEL)) for in_split in half_conditions(cutoff).values()
    ]
    meter_stats = materialize(
        labelled_rows(readings)
        .groupBy("meter_type", "building_id")
        .agg(
            count(train_label).alias("train_rows"),
            avg(train_label).alias("train_mean"),
            count(holdout_label).alias("holdout_rows"),
            avg(holdout_label).alias("holdout_mean"),
            var_pop(holdout_label).alias("holdout_variance"),
        )
    )
    type_mean = try_divide(
        F.sum(col("train_mean") * col("train_rows")), F.sum("train_rows")
    )
    type_means_df = meter_stats.groupBy("meter_type").agg(type_mean.alias("type_mean"))

    def compute_rmsle(prediction: Column) -> Column:
        mse = col("holdout_variance") + F.pow(col("holdout_mean") - prediction, 2)
        return sqrt(try_divide(F.sum(mse * col("holdout_rows")), F.sum("holdout_rows")))

    return (
        # Safe to broadcast: one row per meter type, so at most four rows.
        meter_stats.join(broadcast(type_means_df), "meter_type")
        .groupBy("meter_type")
        .agg(
            F.sum("train_rows").alias("train_rows"),
            F.sum("holdout_rows").alias("holdout_rows"),
            compute_rmsle(col("type_mean")).alias("type_rmsle"),
            compute_rmsle(coalesce("train_mean", "type_mean")).alias("building_rmsle"),
        )
        .filter((col("train_rows") > 0) & (col("holdout_rows") > 0))
    )


def fit_meter_type_models(labelled_df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Fit a log-consumption model per meter type before ``cutoff``; evaluate it on both splits."""
    columns = [*LINEAR_FEATURES, LABEL]
    features_df = labelled_df.dropna(subset=columns).withColumn(
        "half", half_name(cutoff)
    )
    moments = collect_moments(features_df, columns, ["meter_type", "half"])
    summary_rows = []
    for (meter_type, split), train in sorted(moments.items()):
        if split == "train":
            model = fit_ridge_regression(train)
            holdout = moments.get((meter_type, "holdout"))
            row_counts = train.row_count, holdout.row_count if holdout else 0
            errors = model.rmse(train), model.rmse(holdout) if holdout else None
            summary_rows.append(
                (meter_type, *row_counts, [model.intercept, *model.weights], *errors)
            )
    return create_summary_df(
        labelled_df.sparkSession, summary_rows, METER_TYPE_MODELS_SCHEMA
    )


def backtest_penalties(labelled_df: DataFrame) -> DataFrame:
    """Backtest each ridge penalty on the most recent months, using an expanding training window.

    The data is scanned once to compute monthly moments; each fit sums those of all earlier months.
    """
    columns = [*LINEAR_FEATURES, LABEL]
    features_df = labelled_df.dropna(subset=columns).withColumn(
        "fold", trunc(date_of(), "month")
    )
    monthly_moments = {
        key[0]: value
        for key, value in collect_moments(features_df, columns, ["fold"]).items()
    }
    months = sorted(monthly_moments)
    train_moments = {
        fold_start: reduce(
            operator.add,
            (monthly_moments[month] for month in months if month < fold_start),
        )
        for fold_start in months[1:][-FOLD_COUNT:]
    }
    errors = {
        penalty: {
            fold_start: fit_ridge_regression(train, penalty).rmse(
                monthly_moments[fold_start]
            )
            for fold_start, train in train_moments.items()
        }
        for penalty in sorted(RIDGE_PENALTIES)
    }
    best_penalty = (
        min(errors, key=lambda penalty: fmean(errors[penalty].values()))
        if train_moments
        else None
    )
    summary_rows = [
        (
            penalty,
            fold_start,
            train_moments[fold_start].row_count,
            monthly_moments[fold_start].row_count,
            rmse,
            penalty == best_penalty,
        )
        for penalty, rmse_by_fold in errors.items()
        for fold_start, rmse in rmse_by_fold.items()
    ]
    return create_summary_df(labelled_df.sparkSession, summary_rows, BACKTEST_SCHEMA)


def fit_temperature_models(
    readings: DataFrame, buildings: DataFrame, hourly_weather_df: DataFrame
) -> DataFrame:
    """Fit a base load and heating and cooling slopes to each meter's consumption."""
    valid_readings = readings.filter(is_known_meter() & (col("meter_reading") >= 0))
    degree_columns = degree_hours()
    features_df = join_weather(
        join_building_metadata(valid_readings, buildings, "site_id"), hourly_weather_df
    ).withColumns(degree_columns)
    models_df = least_squares_by_group(
        features_df, METER_KEY, list(degree_columns), "meter_reading"
    )
    slope_names = {
        "heating_degrees": "heating_slope",
        "cooling_degrees": "cooling_slope",
    }
    renamed_df = models_df.withColumnsRenamed({"intercept": "base_load", **slope_names})
    return decode_meter(renamed_df.filter(col("row_count") >= MIN_ROWS_PER_METER))
