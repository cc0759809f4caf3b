"""Input table schemas and argument validation helpers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
DOUBLE_ARRAY = ArrayType(DOUBLE)
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

SPLITS = ("train", "test")

# Key columns of a meter, a site and a site's weather. The timestamp comes first because its higher
# cardinality resolves comparisons sooner in a sort-merge join.
METER_KEY = ["building_id", "meter"]
SITE_KEY = ["site_id"]
SITE_HOUR_KEY = ["ts", "site_id"]

# The measure columns of a weather report.
WEATHER_MEASURES = (
    "air_temperature",
    "cloud_coverage",
    "dew_temperature",
    "precip_depth_1_hr",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


READINGS_TRAIN_SCHEMA = build_schema(
    building_id=BIGINT, meter=INT, ts=TIMESTAMP_NTZ, meter_reading=DOUBLE
)
READINGS_TEST_SCHEMA = build_schema(
    row_id=BIGINT, building_id=BIGINT, meter=INT, ts=TIMESTAMP_NTZ
)
BUILDINGS_SCHEMA = build_schema(
    building_id=BIGINT,
    site_id=BIGINT,
    primary_use=STRING,
    square_feet=INT,
    year_built=INT,
    floor_count=INT,
)
WEATHER_SCHEMA = build_schema(
    site_id=BIGINT, ts=TIMESTAMP_NTZ, **dict.fromkeys(WEATHER_MEASURES, DOUBLE)
)
READING_UPDATES_SCHEMA = build_schema(
    update_id=BIGINT,
    received_at=TIMESTAMP_NTZ,
    building_id=BIGINT,
    meter=INT,
    ts=TIMESTAMP_NTZ,
    meter_reading=DOUBLE,
)
PROBLEM_RULES_SCHEMA = build_schema(
    rule_id=BIGINT,
    site_id=BIGINT,
    building_id=BIGINT,
    meter=INT,
    valid_from=TIMESTAMP_NTZ,
    valid_to=TIMESTAMP_NTZ,
    note=STRING,
)
SITE_HOLIDAYS_SCHEMA = build_schema(
    site_id=BIGINT, holiday_date=DATE, holiday_name=STRING
)
CSV_LINES_SCHEMA = build_schema(
    folder=STRING, file_name=STRING, line_no=BIGINT, line=STRING
)

TABLE_SCHEMAS = {
    "readings_train": READINGS_TRAIN_SCHEMA,
    "readings_test": READINGS_TEST_SCHEMA,
    "buildings": BUILDINGS_SCHEMA,
    "weather_train": WEATHER_SCHEMA,
    "weather_test": WEATHER_SCHEMA,
    "reading_updates": READING_UPDATES_SCHEMA,
    "problem_rules": PROBLEM_RULES_SCHEMA,
    "site_holidays": SITE_HOLIDAYS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
}


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` unless ``df`` has all the named columns."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks the columns {missing}; it has {df.columns}.")


def require_one_of(label: str, value: str, choices: Iterable[str]) -> None:
    """Raise ``ValueError`` unless ``value`` is among ``choices``."""
    choices = list(choices)
    if value not in choices:
        raise ValueError(
            f"Unknown {label} {value!r}; choose from {', '.join(choices)}."
        )
