"""Consumption forecast model: ridge regressions of log consumption on all prepared features.

Two regressions are fitted per meter type. The first is for meters seen in training and relies on
their target encoding. The second omits that encoding, so that floor area, site and primary use are
properly weighted for unseen meters. Both are solved from the same moments, so training takes one
pass over the wide table regardless of the number of features or model variants.
"""

import operator
from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    element_at,
    expm1,
    greatest,
    least,
    lit,
    zeroifnull,
)

from meterspark.concurrency import run_concurrently
from meterspark.functions.bands import PRECIPITATION_BANDS
from meterspark.functions.numeric import degree_hours
from meterspark.operators.moments import Moments, collect_moments
from meterspark.operators.regression import LinearFit, fit_ridge_regression
from meterspark.operators.timeseries import lag_column_name
from meterspark.plans.features.encoding import (
    LABEL,
    apply_encodings,
    encode_out_of_fold,
    learn_encodings,
)
from meterspark.plans.features.transformers import KEYS_AND_LABEL, FeaturePreparation
from meterspark.plans.weather.preparation import (
    LAGGED_MEASURES,
    LAG_HOURS,
    add_local_time,
    clock_offsets,
    add_offsets_to_buildings,
)
from meterspark.schemas import BOOLEAN, DOUBLE_ARRAY, STRING, build_schema
from meterspark.sources.storage import Location, materialize
from meterspark.sources.summaries import create_summary_df

RIDGE_PENALTY = 0.001
# Largest integer whose exponential is a finite double; prevents overflow from weather outliers.
MAX_LOG_FORECAST = 709.0

RAIN_INDICATORS = {
    f"rain_band_{i}": band.label for i, band in enumerate(PRECIPITATION_BANDS)
}
# Feature group -> feature -> model input columns derived from it.
FEATURE_GROUPS = {
    "building": {
        "building_id": ["building_code"],
        "site_id": ["site_code"],
        "primary_use": ["use_code"],
        "square_feet": ["square_feet_log1p"],
        "floor_count": ["floor_count"],
        "building_age": ["building_age"],
    },
    "weather": {
        "air_temperature": ["heating_degrees", "cooling_degrees"],
        "cloud_coverage": ["cloud_coverage"],
        "dew_temperature": ["dew_temperature"],
        "precip_depth_1_hr": list(RAIN_INDICATORS),
        "sea_level_pressure": ["sea_level_pressure"],
        "wind_direction": ["wind_direction_sin", "wind_direction_cos"],
        "wind_speed": ["wind_speed_sqrt"],
    },
    "lag": {
        f"{name}_lags": [lag_column_name(name, lag) for lag in range(1, LAG_HOURS + 1)]
        for name in LAGGED_MEASURES
    },
    "calendar": {
        "month": ["month_sin", "month_cos"],
        "dayofweek": ["dayofweek_sin", "dayofweek_cos"],
        "hour": ["hour_sin", "hour_cos"],
        "is_holiday": ["is_holiday"],
        "is_weekend": ["is_weekend"],
    },
}
INPUT_COLUMNS = [
    name
    for group in FEATURE_GROUPS.values()
    for columns in group.values()
    for name in columns
]
REGRESSIONS_SCHEMA = build_schema(
    meter_type=STRING, is_seen=BOOLEAN, centre=DOUBLE_ARRAY, weights=DOUBLE_ARRAY
)


class RegressionParams(NamedTuple):
    """Training means of ``INPUT_COLUMNS`` and the label, plus one coefficient per input."""

    meter_type: str
    is_seen: bool
    centre: list[float]
    weights: list[float]


@dataclass(frozen=True)
class InputBuilder:
    """Fitted preprocessing state that transforms readings into model inputs."""

    preparation: FeaturePreparation
    offsets: DataFrame
    encodings: DataFrame

    @classmethod
    def fit(
        cls, readings: DataFrame, buildings: DataFrame, hourly_weather: DataFrame
    ) -> "InputBuilder":
        """Fit site offsets and target encodings on training readings and materialized weather."""
        lookup_tables = run_concurrently(
            readings.sparkSession,
            lambda: materialize(clock_offsets(hourly_weather)),
            lambda: materialize(learn_encodings(readings, buildings)),
        )
        return cls(FeaturePreparation(keep=[*KEYS_AND_LABEL, LABEL]), *lookup_tables)

    def build(
        self, readings: DataFrame, buildings: DataFrame, hourly_weather: DataFrame
    ) -> DataFrame:
        """Add ``INPUT_COLUMNS`` and ``is_seen`` to readings from any period."""
        buildings_with_offsets = add_offsets_to_buildings(buildings, self.offsets)
        return self._prepared(
            apply_encodings(
                readings, buildings_with_offsets, self.encodings, hourly_weather
            )
        )

    def training_rows(
        self, readings: DataFrame, buildings: DataFrame, hourly_weather: DataFrame
    ) -> DataFrame:
        """Return labeled readings with ``INPUT_COLUMNS``, using out-of-fold target encoding.

        Each row is encoded from rows of other hours to avoid target leakage: an encoding that
        included the row's own label would look more predictive than it is at inference time.
        """
        wide_df = encode_out_of_fold(
            readings, add_offsets_to_buildings(buildings, self.offsets), hourly_weather
        )
        return self._prepared(wide_df).withColumn("is_seen", lit(True))

    def _prepared(self, wide_df: DataFrame) -> DataFrame:
        features_df = self.preparation.transform(add_local_time(wide_df))
        rain_indicators = {
            name: col("precip_depth_1_hr_bin").eqNullSafe(label).cast("int")
            for name, label in RAIN_INDICATORS.items()
        }
        return features_df.withColumns(degree_hours() | rain_indicators)


def fit_regression(
    moments: Moments, is_seen: bool, input_columns: Collection[str] = INPUT_COLUMNS
) -> LinearFit:
    """Fit one meter type's ridge regression, excluding ``building_code`` for unseen meters."""
    feature_indices = [
        i
        for i, name in enumerate(INPUT_COLUMNS)
        if name in input_columns and (is_seen or name != "building_code")
    ]
    return fit_ridge_regression(
        moments, RIDGE_PENALTY, standardize=True, features=feature_indices
    )


@dataclass(frozen=True)
class ForecastModel:
    """Trained forecast model: an input builder, regression parameters and a fallback mean."""

    inputs: InputBuilder
    regressions: list[RegressionParams]
    overall_mean: float

    @classmethod
    def fit(
        cls, readings: DataFrame, buildings: DataFrame, hourly_weather: DataFrame
    ) -> "ForecastModel":
        """Train on the labeled rows of ``readings`` and their materialized ``hourly_weather``."""
        input_builder = InputBuilder.fit(readings, buildings, hourly_weather)
        train_df = input_builder.training_rows(readings, buildings, hourly_weather)
        moments_by_type = collect_moments(
            train_df, [*INPUT_COLUMNS, LABEL], ["meter_type"]
        )
        regressions = []
        for (meter_type,), moments in moments_by_type.items():
            for is_seen in (True, False):
                fit = fit_regression(moments, is_seen)
                regressions.append(
                    RegressionParams(
                        meter_type, is_seen, list(fit.centre), list(fit.weights)
                    )
                )
        overall_mean = (
            float(reduce(operator.add, moments_by_type.values()).means[-1])
            if moments_by_type
            else 0.0
        )
        return cls(input_builder, regressions, overall_mean)

    def predict(
        self, readings: DataFrame, buildings: DataFrame, hourly_weather: DataFrame
    ) -> DataFrame:
        """Add a finite, non-negative, non-null ``prediction`` column.

        Null inputs are imputed with their training mean. Unknown meter types fall back to the
        overall mean.
        """
        regressions_df = create_summary_df(
            readings.sparkSession, self.regressions, REGRESSIONS_SCHEMA
        )
        # Safe to broadcast: two regressions per meter type, so at most eight rows.
        scoring_df = self.inputs.build(readings, buildings, hourly_weather).join(
            broadcast(regressions_df), ["meter_type", "is_seen"], "left"
        )
        scoring_df = scoring_df.withColumn("values", array(*INPUT_COLUMNS))
        # Expanding this sum term by term would generate a method too large for the JIT to compile.
        linear_predictor = aggregate(
            arrays_zip("values", "centre", "weights"),
            element_at("centre", -1),
            lambda acc, x: acc + zeroifnull(x["weights"] * (x["values"] - x["centre"])),
        )
        log_prediction = coalesce(linear_predictor, lit(self.overall_mean))
        clipped_log = least(greatest(log_prediction, lit(0.0)), lit(MAX_LOG_FORECAST))
        return scoring_df.withColumn("prediction", expm1(clipped_log)).drop(
            "values", "centre", "weights"
        )

    def save(self, location: Location) -> None:
        """Save the model atomically to a new directory."""
        with location.publishing() as staging_dir:
            self.write(staging_dir)

    def write(self, model_dir: Location) -> None:
        """Write the model artifacts directly to ``model_dir``."""
        coefficients = {
            "inputs": INPUT_COLUMNS,
            "regressions": self.regressions,
            "mean": self.overall_mean,
        }
        (model_dir / "coefficients.json").write_json(coefficients)
        self.inputs.preparation.save((model_dir / "preparation").path)
        self.inputs.offsets.write.parquet((model_dir / "offsets").path)
        self.inputs.encodings.write.parquet((model_dir / "encodings").path)

    @classmethod
    def load(cls, location: Location) -> "ForecastModel":
        """Load a saved model."""
        coefficients = (location / "coefficients.json").read_json()
        if coefficients["inputs"] != INPUT_COLUMNS:
            raise ValueError(
                f"The model in {location} was trained on other inputs; train it again."
            )
        input_builder = InputBuilder(
            FeaturePreparation.load((location / "preparation").path),
            (location / "offsets").read_table(),
            (location / "encodings").read_table(),
        )
        regressions = [
            RegressionParams(*fields) for fields in coefficients["regressions"]
        ]
        return cls(input_builder, regressions, coefficients["mean"])
