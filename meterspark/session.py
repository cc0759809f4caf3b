"""Build a Spark session with the recommended settings for the jobs.

Job results do not depend on these settings, so any other session works too.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if that adds a shuffle downstream, and record accurate
    # sizes for skewed blocks when there are thousands of partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A reading takes about four bytes on disk, so even small files are worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # The JVM does not JIT-compile larger methods, so have Spark generate several smaller ones.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The jobs share many plan fragments, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``.

    Omit ``master`` when running under ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.appName("meterspark")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
