"""Generate the data quality report, a single JSON document that each audit overwrites."""

import json
import logging
from collections import Counter
from collections.abc import Iterable
from datetime import datetime

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift import sizing
from newssift.errors import describe_error
from newssift.functions.dates import in_utc, format_utc_datetime
from newssift.operators.audit import (
    DEFECT_MESSAGES,
    FAILED,
    VERDICT_COUNT_COLUMNS,
    audit,
    is_recent,
    is_silent_model,
    verdict_distribution,
    with_audit_status,
)
from newssift.session import temporary_settings
from newssift.sources.folders import ParquetTable
from newssift.sources.paths import SharedPath
from newssift.sources.serving import ServingTable

COUNTS = ("total_records", "records_last_24h", *DEFECT_MESSAGES)

# Load sizes vary widely. With only one task per core, most cores would sit idle waiting for stragglers.
_AUDIT_TASKS_PER_CORE = 4
# Each audit time adds a column to the aggregation, and Spark disables whole-stage codegen above 100 columns.
_MOST_TIMES_AHEAD = 64
_TIME_INDEPENDENT_COUNTS = (
    "total_records",
    *DEFECT_MESSAGES,
    *VERDICT_COUNT_COLUMNS.values(),
)
_UNREADABLE_MESSAGE = "The serving table could not be read."
_METRICS_SCHEMA = ", ".join(f"{name} bigint" for name in (*COUNTS, "malformed_records"))
_REPORT_SCHEMA = f"""
    timestamp string,
    data_quality struct<
        status string,
        reason string,
        metrics struct<{_METRICS_SCHEMA}, is_fake_distribution map<string, bigint>>,
        anomalies_detected array<string>
    >
"""

log = logging.getLogger(__name__)


class IncrementalAuditor:
    """Audits a growing table on a known schedule, reading only the new files each time.

    Data files are immutable, so their counts are additive. Only the recent row count depends on the audit time, and it
    is precomputed for upcoming audits. SQL tables always require a full scan. Parquet tables require one if a file was
    removed or the audit time was not precomputed.
    """

    def __init__(self, audit_times: Iterable[datetime]):
        self._times = sorted(map(in_utc, audit_times))
        self._recent_columns: dict[datetime, str] = {}
        self._files: set[str] = set()
        self._counts: Counter[str] = Counter()

    def audit(self, table: ServingTable, rows: DataFrame, as_of: datetime) -> DataFrame:
        """Return a single-row audit result for ``rows``, which must be the full output of ``table.read()``."""
        as_of = in_utc(as_of)
        files = set(rows.inputFiles())
        can_reuse_counts = (
            self._files and self._files <= files and as_of in self._recent_columns
        )
        if can_reuse_counts and isinstance(table, ParquetTable):
            rows = table.read_files(files - self._files)
        else:
            self._start_over(as_of)
        recent_aggs = [
            F.count_if(is_recent(time)).alias(name)
            for time, name in self._recent_columns.items()
        ]
        [new_counts] = (
            audit(rows, also=recent_aggs)
            .select(*_TIME_INDEPENDENT_COUNTS, *self._recent_columns.values())
            .collect()
        )
        self._counts.update(new_counts.asDict())
        self._files = files

        totals = {
            **self._counts,
            "records_last_24h": self._counts[self._recent_columns[as_of]],
        }
        counts_df = rows.sparkSession.createDataFrame(pa.Table.from_pylist([totals]))
        return with_audit_status(
            counts_df, is_silent_model("total_records", "fake_records")
        )

    def _start_over(self, as_of: datetime) -> None:
        upcoming_times = [time for time in self._times if time > as_of][
            :_MOST_TIMES_AHEAD
        ]
        self._recent_columns = {
            time: f"recent_{i}" for i, time in enumerate([as_of, *upcoming_times])
        }
        self._files, self._counts = set(), Counter()


def report_quality(
    spark: SparkSession,
    table: ServingTable,
    as_of: datetime,
    path: str,
    series: IncrementalAuditor | None = None,
) -> dict:
    """Audit the entire serving table, overwrite the report and return its ``data_quality`` section.

    An unreadable table is reported as ``FAILED``, with a reason and no metrics. If ``series`` is provided, files
    counted by an earlier audit are not read again.
    """
    try:
        rows = table.read()
        min_partitions = _AUDIT_TASKS_PER_CORE * sizing.core_count(rows)
        with temporary_settings(
            spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
        ):
            audit_df = (
                series.audit(table, rows, as_of) if series else audit(rows, as_of)
            )
            audit_df = audit_df.withColumn(
                "is_fake_distribution", verdict_distribution()
            )
            data_quality = build_quality_summary(
                audit_df, [*COUNTS, "is_fake_distribution"]
            )
    except (PySparkException, Py4JJavaError) as error:
        log.exception("the audit failed")
        data_quality = {
            "status": FAILED,
            "reason": describe_error(error),
            "anomalies_detected": [_UNREADABLE_MESSAGE],
        }
    write_report(spark, data_quality, as_of, path)
    return data_quality


def build_quality_summary(audit_df: DataFrame, metrics: list[str]) -> dict:
    """Build the report's ``data_quality`` section from a single-row audit result."""
    [row] = audit_df.select(
        "status",
        F.struct(*metrics).alias("metrics"),
        F.col("anomalies").alias("anomalies_detected"),
    ).collect()
    return row.asDict(recursive=True)


def write_report(
    spark: SparkSession, data_quality: dict, as_of: datetime, path: str
) -> None:
    """Overwrite the JSON report at ``path``."""
    report = {"timestamp": format_utc_datetime(as_of), "data_quality": data_quality}
    SharedPath.of(spark, path).write_text(
        json.dumps(report, indent=2, ensure_ascii=False) + "\n"
    )


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as one row with ``timestamp``, ``status``, ``reason``, ``anomalies_detected`` and each metric."""
    report_df = spark.read.schema(_REPORT_SCHEMA).json(
        path, multiLine=True, mode="FAILFAST"
    )
    return (
        report_df.select("timestamp", "data_quality.*")
        .select("*", "metrics.*")
        .drop("metrics")
    )
