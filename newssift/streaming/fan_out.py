"""Write each micro-batch to multiple sinks and record the outcome."""

import json
import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from newssift.errors import describe_error
from newssift.sources.paths import SharedPath
from newssift.sources.workspace import saved_for_retry
from newssift.streaming.runner import MicroBatch

OnError = Literal["stop", "continue"]

_OUTCOME_SCHEMA = (
    "batch_id bigint, messages bigint, first_sent_at timestamp, last_sent_at timestamp, "
    "rows map<string, bigint>, outcome string, error string"
)

log = logging.getLogger(__name__)


class Sink(Protocol):
    """A destination that supports idempotent appends, such as a serving table or a data lake."""

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        """Append the rows atomically. Do nothing if ``load_id`` has already been committed."""


@dataclass
class BatchOutcome:
    """A batch's status (``written``, ``empty`` or ``<sink>_failed``) and the number of ``rows`` written per sink."""

    batch_id: int
    messages: int
    rows: dict[str, int]
    first_sent_at: str | None = None
    last_sent_at: str | None = None
    outcome: str = "empty"
    error: str | None = None


@dataclass(frozen=True)
class FanOutWriter:
    """Computes each batch once and appends it to the sinks in order. If a sink fails, the rest are skipped.

    With ``"stop"``, a failure terminates the query and a restart completes the batch. Its rows are staged in
    ``folder``, so all sinks still get the same predictions. With ``"continue"``, the query moves on without a retry.
    """

    sinks: Mapping[str, Sink]
    folder: str
    on_error: OnError = "stop"

    def __call__(self, batch: MicroBatch) -> None:
        """Write one batch, which must have a ``sent_at`` column. Empty batches are not passed to the sinks."""
        observation = Observation()
        observed_df = batch.rows.observe(observation, _batch_stats())
        with saved_for_retry(
            observed_df, f"{self.folder}/prepared", f"batch-{batch.id}"
        ) as (df, is_new):
            stats = json.loads(
                (observation.get if is_new else df.agg(_batch_stats()).first())[
                    "extent"
                ]
            )
            outcome = BatchOutcome(batch.id, rows=dict.fromkeys(self.sinks, 0), **stats)
            error = (
                self._append_to_sinks(df, batch.load_id, outcome)
                if outcome.messages
                else None
            )
            self._record(df.sparkSession, outcome)
            if error and self.on_error != "continue":
                raise error

    def _append_to_sinks(
        self, df: DataFrame, load_id: str, outcome: BatchOutcome
    ) -> Exception | None:
        for name, sink in self.sinks.items():
            try:
                sink.append(df, load_id)
            except Exception as error:
                outcome.outcome, outcome.error = f"{name}_failed", describe_error(error)
                return error
            outcome.rows[name] = outcome.messages
        outcome.outcome = "written"
        return None

    def _record(self, spark: SparkSession, outcome: BatchOutcome) -> None:
        record = json.dumps(asdict(outcome))
        log.log(
            logging.ERROR if outcome.error else logging.INFO,
            "batch outcome: %s",
            record,
        )
        SharedPath.of(
            spark, f"{self.folder}/outcomes/{outcome.batch_id}.json"
        ).write_text(record)


def read_outcomes(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read the latest recorded :class:`BatchOutcome` for each batch."""
    outcomes_dir = SharedPath.of(spark, checkpoint_dir) / "outcomes"
    outcomes_dir.make_folder()
    return spark.read.schema(_OUTCOME_SCHEMA).json(str(outcomes_dir))


def _batch_stats() -> Column:
    stats = F.struct(
        F.count("*").alias("messages"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    return F.to_json(stats, {"timeZone": "UTC"}).alias("extent")
