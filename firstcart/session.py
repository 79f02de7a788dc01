"""Spark session setup, with the configuration the jobs are tuned for."""

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let AQE use a shuffled hash join over sort-merge when all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "firstcart", local_cores: int | None = None
) -> SparkSession:
    """Get or create a session on the configured cluster, or locally if ``local_cores`` is set."""
    builder = SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    return builder.getOrCreate()
