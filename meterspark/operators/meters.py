"""Common transformations for readings: meter type decoding, building metadata joins, cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from meterspark.functions.meters import is_known_meter, meter_code, meter_type
from meterspark.operators.joins import lookup

Meters = Sequence[tuple[int, str]]

# Meters known to report abnormally high readings, as (building_id, meter type).
KNOWN_FAULTY_METERS: Meters = (
    (1099, "steam"),
    (1197, "steam"),
    (778, "chilledwater"),
    (1021, "hotwater"),
)


def decode_meter(readings: DataFrame) -> DataFrame:
    """Replace the ``meter`` code with ``meter_type``. No-op if already decoded."""
    if "meter" not in readings.columns:
        return readings
    return readings.withColumn("meter", meter_type()).withColumnRenamed(
        "meter", "meter_type"
    )


def is_meter_type(readings: DataFrame, type_name: str) -> Column:
    """Return whether an encoded or decoded reading has the given meter type. Never null."""
    code = meter_code(type_name)
    if "meter" in readings.columns:
        return col("meter").eqNullSafe(code)
    return col("meter_type").eqNullSafe(type_name)


def is_faulty(
    readings: DataFrame, faulty_meters: Meters = KNOWN_FAULTY_METERS
) -> Column:
    """Return whether a reading comes from one of the ``faulty_meters``. Never null."""
    condition = lit(False)
    for building_id, type_name in faulty_meters:
        condition |= col("building_id").eqNullSafe(building_id) & is_meter_type(
            readings, type_name
        )
    return condition


def tag_faulty(
    readings: DataFrame, faulty_meters: Meters = KNOWN_FAULTY_METERS
) -> DataFrame:
    """Add ``problem_tag``: 1 for readings from faulty meters, otherwise 0."""
    return readings.withColumn(
        "problem_tag", is_faulty(readings, faulty_meters).cast("int")
    )


def clean_rows(
    readings: DataFrame, faulty_meters: Meters = KNOWN_FAULTY_METERS
) -> DataFrame:
    """Filter out readings from faulty meters."""
    return readings.filter(~is_faulty(readings, faulty_meters))


def filter_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep rows with a known meter type and a non-null reading."""
    return readings.filter(is_known_meter() & isnotnull("meter_reading"))


def join_building_metadata(
    readings: DataFrame, buildings_df: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join the given building metadata columns (all by default) to each reading.

    Readings can be heavily skewed towards one building, so shuffle joins are salted by timestamp.
    """
    metadata_df = (
        buildings_df.select("building_id", *columns) if columns else buildings_df
    )
    salt_column = "ts" if "ts" in readings.columns else None
    return lookup(readings, metadata_df, ["building_id"], how, salt_column)
