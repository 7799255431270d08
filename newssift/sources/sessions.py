"""Incremental sessionization of each source's messages, with write cost proportional to batch size."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newssift.functions.dates import is_within_duration
from newssift.sources.logs import ParquetLog

SESSION_GAP = timedelta(seconds=120)

_SESSION_SCHEMA = (
    "source string, session_start timestamp, session_end timestamp, messages bigint"
)


class SessionTable:
    """Stores sessions: sequences of a source's messages with no period of inactivity longer than ``gap``.

    Each batch appends its own partial sessions without modifying existing files. Reads merge sessions within ``gap``
    of each other, so a late-arriving message can still bridge two sessions.
    """

    def __init__(self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP):
        self.gap = gap
        self._pieces = ParquetLog(spark, path, _SESSION_SCHEMA)

    def append(self, messages_df: DataFrame, load_id: str | None = None) -> bool:
        """Append sessions built from ``source`` and ``sent_at``. Skip and return False for a duplicate ``load_id``."""
        # Pre-aggregate into gap-sized time buckets: a source's messages in one bucket always share a session.
        bucket = F.floor(
            F.unix_micros("sent_at") / (self.gap // timedelta(microseconds=1))
        ).alias("period")
        bounds = F.min("sent_at").alias("session_start"), F.max("sent_at").alias(
            "session_end"
        )
        buckets_df = messages_df.groupBy("source", bucket).agg(
            *bounds, F.count("*").alias("messages")
        )
        return self._pieces.append(self._joined(buckets_df), load_id)

    def read(self) -> DataFrame:
        """Return one row per source and session, with ``session_start``, ``session_end`` and the ``messages`` count."""
        self._pieces.create()
        return self._joined(self._pieces.read())

    def _joined(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy("source").orderBy("session_start", "session_end")
        max_prev_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = df.withColumn(
            "opens",
            ~is_within_duration(max_prev_end, "session_start", self.gap).eqNullSafe(
                True
            ),
        )
        by_session = flagged_df.withColumn(
            "session", F.count_if("opens").over(window)
        ).groupBy("source", "session")
        bounds = F.min("session_start").alias("session_start"), F.max(
            "session_end"
        ).alias("session_end")
        return by_session.agg(*bounds, F.sum("messages").alias("messages")).drop(
            "session"
        )
