"""Run all fault detectors and write valid and quarantined readings to separate partitions."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from meterspark.concurrency import run_concurrently_by_name
from meterspark.functions.meters import meter_type
from meterspark.functions.timestamps import date_of, timestamp_literal
from meterspark.operators.joins import lookup
from meterspark.operators.meters import join_building_metadata, is_faulty
from meterspark.operators.timeseries import find_flat_runs
from meterspark.plans.quality import screening
from meterspark.plans.quality.tagging import percentage, tag_with_rules
from meterspark.schemas import METER_KEY
from meterspark.sources.storage import Location, materialize

log = logging.getLogger(__name__)

METER_DAY_KEY = [*METER_KEY, "dt"]


def add_quarantine_reasons(
    readings: DataFrame, buildings: DataFrame, rules: DataFrame
) -> DataFrame:
    """Add a sorted array of quarantine ``reasons`` to each reading.

    Every detector runs on the full input. Findings are aggregated by meter and day, so they can
    be attached to the readings in a single join.
    """
    findings = materialize(_detect_faults(readings, buildings))
    tagged_df = tag_with_rules(readings, buildings, rules).withColumn("dt", date_of())
    joined_df = lookup(
        tagged_df, findings, METER_DAY_KEY, spread_by="ts", match_nulls=True
    )

    def covers_reading(finding: Column) -> Column:
        return finding.run_start.isNull() | col("ts").between(
            finding.run_start, finding.run_end
        )

    row_level_reasons = array(
        when(is_faulty(readings), "known_fault"), when(col("problem_tag") == 1, "rule")
    )
    detected_reasons = coalesce(F.filter("findings", covers_reading).reason, array())
    reasons = sort_array(
        array_union(detected_reasons, array_compact(row_level_reasons))
    )
    return joined_df.select(*readings.columns, reasons.alias("reasons"))


def curate_readings(
    readings: DataFrame, buildings: DataFrame, rules: DataFrame, output: Location
) -> DataFrame:
    """Write readings to the ``status=sound`` and ``status=quarantine`` partitions; return all rows.

    The quarantined percentage is logged and written to ``_report.json`` in the same directory.
    """
    schema = readings.withColumn("reasons", lit(None).cast("array<string>")).schema

    def write_output(staging_dir: Location) -> None:
        is_faulty_row = size("reasons") > 0
        status = when(is_faulty_row, "quarantine").otherwise("sound")
        curated_df = add_quarantine_reasons(readings, buildings, rules).withColumn(
            "status", status
        )
        curated_df.write.partitionBy("status").parquet(staging_dir.path)
        percent_expr = percentage(count_if(col("status") == "quarantine"), count("*"))
        quarantined_percent = (
            staging_dir.read_table(curated_df.schema).agg(percent_expr).first()[0]
            or 0.0
        )
        (staging_dir / "_report.json").write_json(
            {"quarantined_percent": quarantined_percent}
        )

    output.ensure(write_output)
    quarantined_percent = (output / "_report.json").read_json()["quarantined_percent"]
    log.info("%.2f%% of the readings were set aside", quarantined_percent)
    return output.read_table(schema).select(*schema.names)


def _detect_faults(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Collect a small array of faults per meter and day. All but flat runs cover the whole day."""
    meter_days = readings.select(*METER_KEY, date_of().alias("dt")).distinct()
    meter_days = materialize(join_building_metadata(meter_days, buildings, "site_id"))

    def find_flat_run_days() -> DataFrame:
        non_null_readings = readings.dropna(subset=["meter", "meter_reading"])
        runs = find_flat_runs(
            non_null_readings, METER_KEY, "meter_reading", screening.MIN_FLAT_HOURS
        )
        return runs.withColumn(
            "dt", explode(sequence(date_of("run_start"), date_of("run_end")))
        )

    def find_dropout_meter_days() -> DataFrame:
        dropout_days = materialize(
            screening.find_site_dropout_days(readings, buildings).select(
                "site_id", "dt"
            )
        )
        return lookup(
            meter_days,
            dropout_days,
            dropout_days.columns,
            "left_semi",
            spread_by="building_id",
        )

    def find_suspect_meter_days() -> DataFrame:
        suspect_meters = screening.compute_intensity_ratios(readings, buildings).filter(
            "is_suspect"
        )
        suspect_meters = materialize(suspect_meters.select("building_id", "meter_type"))
        days_with_type = meter_days.withColumn("meter_type", meter_type())
        return lookup(
            days_with_type, suspect_meters, suspect_meters.columns, "left_semi"
        )

    detectors = {
        "flat_run": find_flat_run_days,
        "high_episode": lambda: screening.find_high_usage_days(readings, buildings),
        "spotty_site": find_dropout_meter_days,
        "suspect_meter": find_suspect_meter_days,
    }

    def run_detector(reason: str) -> DataFrame:
        detected_df = detectors[reason]()
        interval_columns = [
            (
                col(name) if name in detected_df.columns else timestamp_literal(None)
            ).alias(name)
            for name in ("run_start", "run_end")
        ]
        finding = struct(lit(reason).alias("reason"), *interval_columns)
        return detected_df.select(*METER_DAY_KEY, finding.alias("finding"))

    all_findings = reduce(
        DataFrame.union,
        run_concurrently_by_name(
            readings.sparkSession, detectors, run_detector
        ).values(),
    )
    return all_findings.groupBy(*METER_DAY_KEY).agg(
        collect_list("finding").alias("findings")
    )
