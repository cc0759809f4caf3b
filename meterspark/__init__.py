"""Clean, enrich, profile and forecast hourly meter and weather data on Apache Spark."""

__version__ = "0.2.0"
