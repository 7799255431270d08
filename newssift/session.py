"""Spark session settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_RUNTIME_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Text processing is CPU-intensive per byte, so even a small shuffle benefits from using all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Long texts would otherwise be sent in 64 MB Arrow batches, of which the JVM and Python each hold several copies.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # JSON may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Results don't depend on the time zone, but printed timestamps do.
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column takes longer than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "newssift", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, connectors and credentials come from spark-submit or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the package's runtime settings without overriding values already set on the session."""
    for key, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override runtime settings for the duration of a ``with`` block."""
    # Skip values already in effect: another thread's block may have set them, and it will restore the originals.
    previous = {
        key: old
        for key, new in settings.items()
        if (old := spark.conf.get(key, None)) != new
    }
    try:
        for key in previous:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
