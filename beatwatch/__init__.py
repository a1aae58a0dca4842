"""Crime analytics and alerting for a city's incident records, on Apache Spark."""

__version__ = "0.1.0"
