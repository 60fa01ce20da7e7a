"""Build a SparkSession with the configuration that the jobs are tuned for.

The CLI uses this session, but the library works with any SparkSession.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "claimloom", extra_config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from the cluster config."""
    config = {**SPARK_CONFIG, **(extra_config or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
