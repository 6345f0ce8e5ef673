"""SparkSession setup tuned for the datamart. None of these settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs about a dozen JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SQL_SETTINGS = {
    # The JVM does not JIT-compile methods over 8,000 bytes, which whole-stage codegen exceeds on
    # wide tables. With this limit Spark falls back to smaller methods that do get compiled.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Spark regenerates the plan description after every AQE stage, which is slow in verbose modes.
    "spark.sql.ui.explainMode": "simple",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a SparkSession. ``settings`` and ``spark-submit`` configs override ``SQL_SETTINGS``."""
    builder = SparkSession.builder.appName("riskmart").config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
