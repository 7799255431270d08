"""The six-hourly pipeline cycle, from landed payloads to an updated quality report. Any scheduler can trigger it."""

import itertools
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newssift.functions.dates import RUN_INTERVAL, RUN_SECONDS, in_utc
from newssift.jobs.ingest import ingest_feeds
from newssift.jobs.report import IncrementalAuditor, report_quality
from newssift.services.classifier import Classifier
from newssift.sources.calls import CallLog
from newssift.sources.lake import Lake
from newssift.sources.logs import ParquetLog
from newssift.sources.serving import ServingTable
from newssift.sources.topic import Topic
from newssift.streaming.enrichment import start_enrichment
from newssift.streaming.runner import StreamRun


class CycleResult(NamedTuple):
    """A run's published message count and the ``data_quality`` section of its report."""

    published: int
    data_quality: dict


@dataclass(frozen=True)
class PipelineRunner:
    """Runs pipeline cycles against a shared set of stores and services.

    When running several slots in one process, set ``audits`` to an auditor built from their end times so that each
    row is audited only once.
    """

    topic: Topic
    table: ServingTable
    lake: Lake
    classifier: Classifier
    checkpoint: str
    report_path: str
    calls: CallLog | None = None
    audits: IncrementalAuditor | None = None

    def run(
        self, feeds: DataFrame, payloads: DataFrame, slot_start: datetime
    ) -> CycleResult:
        """Publish the slot's payloads, write the enriched messages to both sinks, and audit as of the slot's end.

        A failing step raises and aborts the remaining steps. Rerunning a slot completes it without creating duplicates
        and also publishes any payloads that have landed since its last run.
        """
        start = in_utc(slot_start)
        if start.timestamp() % RUN_SECONDS:
            raise ValueError(
                f"a slot starts at 00, 06, 12 or 18 o'clock UTC, not at {start}"
            )
        end = start + RUN_INTERVAL
        slot_payloads = payloads.filter(
            (F.col("fetched_at") >= start) & (F.col("fetched_at") < end)
        )
        published_count = self._publish_new(
            feeds, slot_payloads, f"slot-{start:%Y%m%dT%H}"
        )
        self.table.create()
        stores = self.topic, self.table, self.lake
        start_enrichment(
            *stores, self.classifier, StreamRun(self.checkpoint), calls=self.calls
        ).awaitTermination()
        data_quality = report_quality(
            feeds.sparkSession, self.table, end, self.report_path, self.audits
        )
        return CycleResult(published_count, data_quality)

    def _publish_new(self, feeds: DataFrame, payloads: DataFrame, slot_id: str) -> int:
        """Record the slot's new payloads as the next batch in its write-ahead log, then publish that batch."""
        payload_log = ParquetLog(
            feeds.sparkSession,
            f"{self.checkpoint}/payloads/{slot_id}",
            "payload_id bigint, turn int",
        )

        def publish_batch(batch_id: int) -> int:
            batch_payloads = payloads.join(
                payload_log.read().filter(F.col("turn") == batch_id),
                "payload_id",
                "semi",
            )
            return ingest_feeds(
                feeds, batch_payloads, self.topic, f"{slot_id}-{batch_id}"
            )

        batch_id = next(i for i in itertools.count() if not payload_log.has(str(i)))
        # The previous run may have been interrupted after logging its batch but before publishing it.
        recovered_count = publish_batch(batch_id - 1) if batch_id else 0
        new_payloads = (
            payloads.join(payload_log.read(), "payload_id", "anti")
            if batch_id
            else payloads
        )
        payload_log.append(
            new_payloads.select("payload_id", F.lit(batch_id).alias("turn")).hint(
                "rebalance"
            ),
            str(batch_id),
        )
        return recovered_count + publish_batch(batch_id)
