"""Tag readings using the list of faulty meters or a table of rules.

Matching every reading against every rule of its building would be a range join on a hot key.
Instead the rules are resolved against the days on which each meter reported, and flattened into
non-overlapping intervals. A reading then falls in at most one interval of its own meter and day,
so the readings are joined once, without fan-out.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bround,
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    explode,
    greatest,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from meterspark.functions.timestamps import date_of
from meterspark.operators.intervals import flatten_intervals
from meterspark.operators.joins import lookup
from meterspark.operators.meters import (
    KNOWN_FAULTY_METERS,
    Meters,
    join_building_metadata,
    is_faulty,
)
from meterspark.schemas import METER_KEY
from meterspark.sources.storage import materialize

METER_DAY_KEY = [*METER_KEY, "day"]
SCOPE_KEY = ["scope", "scope_id"]


def compute_faulty_share(
    readings: DataFrame, faulty_meters: Meters = KNOWN_FAULTY_METERS
) -> DataFrame:
    """Return the total row count, and the count and percentage (two decimals) from faulty meters."""
    counts = readings.agg(
        F.count("*").alias("row_count"),
        count_if(is_faulty(readings, faulty_meters)).alias("tagged_count"),
    )
    percent = percentage(col("tagged_count"), col("row_count"))
    return counts.withColumn("tagged_percent", percent)


def percentage(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half to even to two decimals."""
    # Use decimal arithmetic, because a double cannot reliably detect an exact rounding tie.
    return bround(try_divide((100 * count).cast("decimal(18,0)"), total), 2).cast(
        "double"
    )


def tag_with_rules(
    readings: DataFrame, buildings: DataFrame, rules: DataFrame
) -> DataFrame:
    """Add ``problem_tag`` and the smallest matching ``rule_id`` to every reading.

    A rule matches if each of its non-null site, building and meter equals the reading's and the
    timestamp is in [``valid_from``, ``valid_to``). A null in the reading fails any condition on
    that column, and a rule with neither a site nor a building matches nothing.
    """
    readings_with_day = readings.withColumn("day", date_of())
    meter_days = materialize(
        join_building_metadata(
            readings_with_day.select(*METER_DAY_KEY).distinct(), buildings, "site_id"
        )
    )
    rule_matches = materialize(_match_rules_per_meter_day(meter_days, rules))
    null_day_matches = rule_matches.filter(isnull("day"))
    intervals = materialize(
        flatten_intervals(rule_matches, METER_DAY_KEY, "rule_id").unionByName(
            null_day_matches
        )
    )
    ts = col("ts")
    in_interval = ts.isNull() | ((ts >= col("start")) & (ts < col("end")))
    tagged = lookup(
        readings_with_day,
        intervals,
        METER_DAY_KEY,
        spread_by="ts",
        match_nulls=True,
        where=in_interval,
    )
    tag = col("rule_id").isNotNull().cast("int").alias("problem_tag")
    return tagged.select(*readings.columns, tag, "rule_id")


def _match_rules_per_meter_day(meter_days: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the smallest ``rule_id`` for each distinct [``start``, ``end``) interval of a meter-day."""
    # Both building-scoped and site-scoped rules apply to a meter, so emit one row per scope.
    scoped = meter_days.withColumns(
        {"building": col("building_id"), "site": col("site_id")}
    )
    scoped = scoped.unpivot(
        [*METER_DAY_KEY, "site_id"], ["building", "site"], *SCOPE_KEY
    )
    days_by_scope = scoped.groupBy(*SCOPE_KEY).agg(collect_set("day").alias("days"))
    rule_applies = _is_wildcard_or_equal(
        "rule_site", "site_id"
    ) & _is_wildcard_or_equal("rule_meter", "meter")
    daily_rules = materialize(_split_rules_by_day(rules, days_by_scope))
    matches = lookup(
        scoped,
        daily_rules,
        [*SCOPE_KEY, "day"],
        "inner",
        "building_id",
        True,
        rule_applies,
    )
    return matches.groupBy(*METER_DAY_KEY, "start", "end").agg(
        F.min("rule_id").alias("rule_id")
    )


def _split_rules_by_day(rules: DataFrame, days_by_scope: DataFrame) -> DataFrame:
    """Split each rule into daily intervals, for the days on which its building or site has readings."""
    scoped_rules = rules.select(
        when(isnull("building_id"), "site").otherwise("building").alias("scope"),
        coalesce("building_id", "site_id").alias("scope_id"),
        col("site_id").alias("rule_site"),
        col("meter").alias("rule_meter"),
        "valid_from",
        "valid_to",
        "rule_id",
    ).join(days_by_scope, SCOPE_KEY)
    first_day = date_of("valid_from")
    last_day = date_of("valid_to")
    days = F.filter(
        "days",
        lambda day: day.between(coalesce(first_day, day), coalesce(last_day, day)),
    )
    # Readings with a null timestamp have a null day, which only an unbounded rule matches.
    is_unbounded = isnull("valid_from") & isnull("valid_to")
    days = when(is_unbounded, array_append(days, lit(None).cast("date"))).otherwise(
        days
    )
    start = greatest("valid_from", col("day").cast("timestamp_ntz"))
    end = least("valid_to", date_add("day", 1).cast("timestamp_ntz"))
    return (
        scoped_rules.withColumn("day", explode(days))
        .filter(is_unbounded | (start < end))
        .groupBy(
            *SCOPE_KEY,
            "day",
            "rule_site",
            "rule_meter",
            start.alias("start"),
            end.alias("end")
        )
        .agg(F.min("rule_id").alias("rule_id"))
    )


def _is_wildcard_or_equal(rule_col: str, value_col: str) -> Column:
    return isnull(rule_col) | (col(rule_col) == col(value_col))
