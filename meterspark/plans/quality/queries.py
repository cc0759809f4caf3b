"""Data quality jobs that run on a data directory."""

import logging

from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from meterspark.operators.mahalanobis import fit_baseline, trim_outliers
from meterspark.operators.meters import clean_rows, decode_meter, tag_faulty
from meterspark.operators.reshaping import union_with_label
from meterspark.operators.timeseries import find_flat_runs, find_gaps
from meterspark.plans.quality import curation, screening, tagging, validation
from meterspark.plans.quality.screening import (
    MAX_TRIM_ITERATIONS,
    MIN_FLAT_HOURS,
    SCORING_COLUMNS,
    TRIM_SCORE_THRESHOLD,
)
from meterspark.schemas import BIGINT, DOUBLE, INT, METER_KEY, build_schema
from meterspark.sources.storage import materialize_result, summary_job
from meterspark.sources.summaries import create_summary_df
from meterspark.sources.tables import Tables

log = logging.getLogger(__name__)

# Maps each table name to (primary key columns, foreign key column, referenced table).
JOIN_KEYS = {
    "readings_train": ([*METER_KEY, "ts"], "building_id", "buildings"),
    "readings_test": ([*METER_KEY, "ts"], "building_id", "buildings"),
    "buildings": (["building_id"], "site_id", "weather_train"),
    "weather_train": (["site_id", "ts"], "site_id", "buildings"),
    "weather_test": (["site_id", "ts"], "site_id", "buildings"),
}
TRIMMING_LOG_SCHEMA = build_schema(
    round_no=INT,
    row_count=BIGINT,
    dropped_count=BIGINT,
    **{f"mean_{name}": DOUBLE for name in SCORING_COLUMNS},
)


def tag_problem_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag readings from known faulty meters and log the percentage of rows tagged."""
    readings = Tables(spark, data_dir).readings()
    tagged_percent = tagging.compute_faulty_share(readings).first().tagged_percent
    log.info("Faulty meters account for %.2f%% of the readings", tagged_percent or 0)
    return decode_meter(tag_faulty(readings))


def problem_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of training readings that come from faulty meters."""
    return tagging.compute_faulty_share(Tables(spark, data_dir).readings())


def tag_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag readings that match operator-defined rules on site, building, meter and time range."""
    tables = Tables(spark, data_dir)
    return tagging.tag_with_rules(
        tables.readings(), tables.buildings(), tables.read("problem_rules")
    )


def check_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, duplicate, conflicting and unmatched keys in every input table."""
    tables = Tables(spark, data_dir)
    checks = {
        name: validation.check_key_integrity(
            tables.read(name), primary_key, foreign_key, tables.read(referenced_table)
        )
        for name, (primary_key, foreign_key, referenced_table) in JOIN_KEYS.items()
    }
    return union_with_label("table_name", checks)


def validate_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and quarantined readings separately, and count rows by building and status."""
    tables = Tables(spark, data_dir)
    output_dir = tables.output(output, "readings_train", "buildings")
    output_dfs = validation.split_valid_and_quarantine(
        tables.readings(), tables.buildings(), output_dir
    )
    return validation.count_by_status(*output_dfs)


def curate_training_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run six fault checks and write the readings, with fault reasons, partitioned by status."""
    tables = Tables(spark, data_dir)
    input_names = ("readings_train", "buildings", "problem_rules")
    output_dir = tables.output(output, *input_names) / "curated_readings"
    return curation.curate_readings(*map(tables.read, input_names), output_dir)


def meter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's gaps, i.e. ranges of consecutive hours with missing or null readings."""
    return find_gaps(_load_non_null_readings(spark, data_dir), METER_KEY)


def flat_reading_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of a day or longer in which a meter is stuck at zero or another constant value."""
    return find_flat_runs(
        _load_non_null_readings(spark, data_dir),
        METER_KEY,
        "meter_reading",
        MIN_FLAT_HOURS,
    )


def spotty_site_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an entire site reported zero or near-zero readings."""
    tables = Tables(spark, data_dir)
    return screening.find_site_dropout_days(tables.readings(), tables.buildings())


@summary_job
def suspect_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag meters whose usage per square foot is at least four times their type's median."""
    tables = Tables(spark, data_dir)
    return screening.compute_intensity_ratios(tables.readings(), tables.buildings())


@summary_job
def high_reading_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a meter's usage per square foot is abnormally high for its type."""
    tables = Tables(spark, data_dir)
    return screening.find_high_usage_episodes(tables.readings(), tables.buildings())


def peel_outlier_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively find meters that skew their type's mean, even if masked by larger outliers."""
    return screening.remove_outliers_iteratively(Tables(spark, data_dir).readings())


def mahalanobis_scores(
    spark: SparkSession, data_dir: str, covariance: ArrayLike | None = None
) -> DataFrame:
    """Score each reading by Mahalanobis distance over consumption, floor area and temperatures.

    The mean is estimated from the clean readings, as is the covariance unless one is supplied.
    """
    inputs = Tables(spark, data_dir).inputs()
    features = materialize_result(
        spark, lambda: screening.build_scoring_features(*inputs)
    )
    baseline = fit_baseline(clean_rows(features), SCORING_COLUMNS)
    if covariance is not None:
        baseline = baseline.with_covariance(covariance)
    return features.withColumn("score", baseline.distance()).drop(*SCORING_COLUMNS)


@summary_job
def trimmed_mahalanobis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim outliers and refit the baseline until convergence; return one summary row per fit."""
    clean_features = clean_rows(
        screening.build_scoring_features(*Tables(spark, data_dir).inputs())
    )
    fits = trim_outliers(
        clean_features, SCORING_COLUMNS, TRIM_SCORE_THRESHOLD, MAX_TRIM_ITERATIONS
    )
    summary_rows = [
        (iteration, baseline.row_count, dropped_count, *baseline.mean)
        for iteration, (baseline, dropped_count) in enumerate(fits, start=1)
    ]
    return create_summary_df(spark, summary_rows, TRIMMING_LOG_SCHEMA)


def _load_non_null_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .readings()
        .filter(isnotnull("meter") & isnotnull("meter_reading"))
    )
