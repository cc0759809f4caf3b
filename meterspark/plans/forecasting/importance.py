"""Rank the forecast model's features by drop-column importance."""

import math
from collections.abc import Collection
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from meterspark.operators.moments import collect_moments
from meterspark.plans.datasets.splitting import half_conditions, half_name
from meterspark.plans.features.encoding import LABEL, labelled_rows
from meterspark.plans.forecasting.model import (
    FEATURE_GROUPS,
    INPUT_COLUMNS,
    InputBuilder,
    fit_regression,
)
from meterspark.schemas import DOUBLE, INT, STRING, build_schema
from meterspark.sources.summaries import create_summary_df

FEATURE_RANKING_SCHEMA = build_schema(
    place=INT,
    feature=STRING,
    feature_group=STRING,
    importance=DOUBLE,
    gain_alone=DOUBLE,
    rmsle_without=DOUBLE,
    rmsle_with_all=DOUBLE,
)


class _FeatureScore(NamedTuple):
    feature: str
    feature_group: str
    importance: float
    gain_alone: float
    rmsle_without: float
    rmsle_with_all: float


def rank_features(
    readings: DataFrame,
    buildings: DataFrame,
    hourly_weather_df: DataFrame,
    cutoff: datetime | None,
) -> DataFrame:
    """Train on rows before ``cutoff`` and rank features by their effect on the holdout error.

    ``importance`` is the increase in root mean squared log error (RMSLE) when the model is refitted
    without the feature. Correlated features all score low on this metric, so ``gain_alone`` also
    reports how much the feature alone improves on the meter type's mean. All refits reuse moments
    computed in a single pass. The result is empty if no meter type has readings in both splits.
    """
    is_train, is_holdout = half_conditions(cutoff).values()
    train_df = readings.filter(is_train)
    holdout_df = readings.filter(is_holdout)
    builder = InputBuilder.fit(train_df, buildings, hourly_weather_df)
    features_df = builder.training_rows(
        train_df, buildings, hourly_weather_df.filter(is_train)
    ).unionByName(
        builder.build(
            labelled_rows(holdout_df), buildings, hourly_weather_df.filter(is_holdout)
        )
    )
    features_df = features_df.withColumn("half", half_name(cutoff))
    moments = collect_moments(
        features_df, [*INPUT_COLUMNS, LABEL], ["half", "meter_type", "is_seen"]
    )
    eval_sets = [
        (moments["train", meter_type, True], is_seen, holdout)
        for (split, meter_type, is_seen), holdout in moments.items()
        if split == "holdout" and ("train", meter_type, True) in moments
    ]
    if not eval_sets:
        return create_summary_df(readings.sparkSession, [], FEATURE_RANKING_SCHEMA)

    def compute_holdout_rmsle(input_cols: Collection[str]) -> float:
        sum_squared_error = sum(
            fit_regression(train, is_seen, input_cols).rmse(holdout) ** 2
            * holdout.row_count
            for train, is_seen, holdout in eval_sets
        )
        return math.sqrt(
            sum_squared_error / sum(holdout.row_count for _, _, holdout in eval_sets)
        )

    full_rmsle = compute_holdout_rmsle(INPUT_COLUMNS)
    baseline_rmsle = compute_holdout_rmsle(())
    scores = []
    for group, features in FEATURE_GROUPS.items():
        for feature, input_cols in features.items():
            ablated_rmsle = compute_holdout_rmsle(set(INPUT_COLUMNS) - set(input_cols))
            gain_alone = baseline_rmsle - compute_holdout_rmsle(input_cols)
            scores.append(
                _FeatureScore(
                    feature,
                    group,
                    ablated_rmsle - full_rmsle,
                    gain_alone,
                    ablated_rmsle,
                    full_rmsle,
                )
            )
    ranked_scores = sorted(scores, key=lambda score: (-score.importance, score.feature))
    return create_summary_df(
        readings.sparkSession,
        [(rank, *score) for rank, score in enumerate(ranked_scores, 1)],
        FEATURE_RANKING_SCHEMA,
    )
