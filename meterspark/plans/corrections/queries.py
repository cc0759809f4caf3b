"""Entry points for the correction jobs.

Output tables are partitioned by ``period``: day, week or month. Rerunning a job on the same output
applies new updates, and fails if the original readings or the period have changed.
"""

from pyspark.sql import DataFrame, SparkSession

from meterspark.plans.corrections.daily_means import DailyMeansTable
from meterspark.plans.corrections.upserts import ReadingStore
from meterspark.sources.tables import Tables


def upsert_reading_updates(
    spark: SparkSession, data_dir: str, output: str | None = None, period: str = "month"
) -> DataFrame:
    """Idempotently upsert late and corrected readings into a stored copy of the readings."""
    tables = Tables(spark, data_dir)
    store = ReadingStore(tables.output(output, "readings_train"), period)
    store.load(tables.readings())
    store.merge(tables.read("reading_updates"))
    return store.read()


def refresh_daily_means(
    spark: SparkSession, data_dir: str, output: str | None = None, period: str = "month"
) -> DataFrame:
    """Incrementally refresh the stored daily means per meter, in monthly batches of corrections."""
    tables = Tables(spark, data_dir)
    means_table = DailyMeansTable(
        tables.output(output, "readings_train") / "daily_means", period
    )
    means_table.refresh(tables.readings(), tables.read("reading_updates"))
    return means_table.read()
