"""Log of the model calls made by this package."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift.schemas import MODEL_CALL_SCHEMA
from newssift.sources.logs import ParquetLog


class CallLog:
    """Stores one row per message and attempt, including failures. The message ID is used as the ``request_id``."""

    def __init__(self, spark: SparkSession, path: str):
        self._log = ParquetLog(spark, path, MODEL_CALL_SCHEMA)

    def append(
        self,
        df: DataFrame,
        load_id: str | None = None,
        earlier_attempts: Column | int = 0,
    ) -> bool:
        """Log the ``calls`` of classified messages. A repeated ``load_id`` is a no-op and returns False."""
        calls_df = df.select("*", F.posexplode("calls").alias("place", "call"))
        attempt = (F.col("place") + earlier_attempts + 1).alias("attempt")
        log_df = calls_df.select(
            F.col("message_id").alias("request_id"),
            attempt,
            "source",
            "title",
            "call.*",
        )
        return self._log.append(log_df, load_id)

    def read(self) -> DataFrame:
        """Return all logged calls."""
        self._log.create()
        return self._log.read()
