"""Plans for auditing data quality in the snapshot's serving table, lake and raw payloads."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift.functions.dates import is_iso_date
from newssift.jobs.report import COUNTS, read_report, report_quality
from newssift.operators import audit, freshness
from newssift.operators.classify import classify
from newssift.operators.extract import decode_payloads, extract_articles
from newssift.operators.messages import decode_messages
from newssift.schemas import PARTITION_FIELDS, SERVING_SCHEMA
from newssift.sources.folders import ParquetTable
from newssift.sources.snapshot import Snapshot

AS_OF = datetime(2025, 4, 1, tzinfo=timezone.utc)

_AUDIT_STATUS_FIELDS = ("fake_records", "silent_model", "status")


def quality_report(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Audit the serving table, write the report and return it as a single flattened row."""
    verdict_counts = {
        name: F.coalesce(
            F.try_element_at("is_fake_distribution", F.lit(label)), F.lit(0)
        )
        for label, name in audit.VERDICT_COUNT_COLUMNS.items()
    }
    report = _write_and_read_report(spark, data_dir, as_of).withColumns(verdict_counts)
    return report.select(
        *COUNTS,
        *verdict_counts,
        audit.is_silent_model("total_records", "fake_records").alias("silent_model"),
        F.size("anomalies_detected").alias("anomaly_count"),
        F.array_join("anomalies_detected", " ").alias("anomalies"),
        "status",
    )


def report_write(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the report and read back its timestamp, status, record count and verdict distribution."""
    distribution = F.to_json("is_fake_distribution").alias("is_fake_distribution")
    return _write_and_read_report(spark, data_dir, as_of).select(
        "timestamp", "status", "total_records", distribution
    )


def total_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all rows, including duplicates."""
    return _run_audit(spark, data_dir).select("total_records")


def records_last_24h(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count rows whose event date is at or after ``as_of`` minus 24 hours, using string comparison."""
    return _run_audit(spark, data_dir, as_of).select("records_last_24h")


def missing_fields_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with a missing title, summary or source."""
    return _run_audit(spark, data_dir).select("missing_fields_records")


def short_titles_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose title is below the minimum length."""
    return _run_audit(spark, data_dir).select("short_titles_records")


def invalid_dates_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows whose event date is not valid ISO 8601."""
    return _run_audit(spark, data_dir).select("invalid_dates_records")


def is_fake_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows for each verdict present in the table."""
    return _run_audit(spark, data_dir).select(
        F.explode(audit.verdict_distribution()).alias("label", "records")
    )


def silent_model_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the model flagged nothing as fake despite enough rows to expect at least one."""
    return _run_audit(spark, data_dir).select(
        "total_records", "fake_records", "silent_model"
    )


def anomaly_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit anomalies with their zero-based positions in the report."""
    return _run_audit(spark, data_dir).select(
        F.posexplode("anomalies").alias("position", "anomaly")
    )


def quality_flags(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return every row with the audit's four row-level quality flags."""
    return audit.with_quality_flags(
        Snapshot(spark, data_dir).table("news_articles"), as_of
    )


def validate_iso_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct event date with its validity flag and row count."""
    dates = (
        Snapshot(spark, data_dir)
        .table("news_articles")
        .groupBy("event_date")
        .agg(F.count("*").alias("records"))
    )
    return dates.select(
        "event_date", is_iso_date("event_date").alias("is_valid"), "records"
    )


def quality_by_source(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute audit metrics per source."""
    source_metrics = audit.audit(
        Snapshot(spark, data_dir).table("news_articles"), as_of, by=["source"]
    )
    return source_metrics.select("source", *COUNTS, *_AUDIT_STATUS_FIELDS)


def quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audit metrics per daily lake partition."""
    daily_metrics = audit.audit(
        Snapshot(spark, data_dir).table("news_lake"), by=PARTITION_FIELDS
    )
    return daily_metrics.select(
        *PARTITION_FIELDS,
        "total_records",
        *audit.DEFECT_MESSAGES,
        *_AUDIT_STATUS_FIELDS,
    )


def landed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and classify articles from raw payloads and audit them per source, in one pass before publishing."""
    snapshot = Snapshot(spark, data_dir)
    articles = extract_articles(
        decode_payloads(snapshot.payloads(), snapshot.table("feeds"))
    )
    source_metrics = audit.audit(
        classify(articles, snapshot.classifier()), by=["source"]
    )
    return source_metrics.select(
        "source", "total_records", *audit.DEFECT_MESSAGES, *_AUDIT_STATUS_FIELDS
    )


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag from article publication to arrival on the topic, per source."""
    return freshness.compute_ingest_lag(
        decode_messages(Snapshot(spark, data_dir).spread("raw_news"))
    )


def stale_sources(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag outlets that published no articles in the 24 hours before ``as_of``."""
    snapshot = Snapshot(spark, data_dir)
    return freshness.compute_source_activity(
        snapshot.table("outlets"), snapshot.table("news_articles"), as_of
    )


def _run_audit(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the full audit. Column pruning ensures Spark computes only the counts the caller selects."""
    return audit.audit(Snapshot(spark, data_dir).table("news_articles"), as_of)


def _write_and_read_report(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    path = f"{snapshot.scratch('report')}/quality.json"
    report_quality(
        spark,
        ParquetTable(spark, snapshot.path("news_articles"), SERVING_SCHEMA),
        as_of,
        path,
    )
    return read_report(spark, path)
