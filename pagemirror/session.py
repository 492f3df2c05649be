"""Spark session builders tuned for these jobs. The library also works with your own session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON compresses so well that even a small file split justifies its own task.
    "spark.sql.files.openCostInBytes": "256k",
    # A run executes many short queries. These two settings reduce plan building and codegen time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# JSON parsing allocates many short-lived objects, which the parallel GC handles best.
_LOCAL_JVM_OPTIONS = "-Xms2g -XX:+UseParallelGC -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the cluster the application was submitted to."""
    builder = SparkSession.builder.appName("pagemirror")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with minimal logging, for tests and experiments."""
    spark = build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark
