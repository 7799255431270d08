"""Data quality audit: row-level checks, aggregate counts, and a status derived from the counts.

All counts come from a single scan and a single aggregation, with map-side partial aggregation.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.functions.dates import in_utc, is_iso_date, format_utc_datetime
from newssift.functions.text import is_non_empty

MIN_TITLE_LENGTH = 5
RECENT_WINDOW = timedelta(hours=24)
# With more rows than this and none flagged as fake, the model is probably not working.
SILENT_MODEL_ROW_THRESHOLD = 10

SUCCESS = "SUCCESS"
WARNING = "WARNING"
FAILED = "FAILED"

DEFECT_MESSAGES = {
    "missing_fields_records": "%d article(s) lack a title, a summary or a source.",
    "short_titles_records": f"%d article(s) have a title under {MIN_TITLE_LENGTH} characters.",
    "invalid_dates_records": "%d article(s) have an event date that is not ISO 8601.",
}
SILENT_MODEL_MESSAGE = "No article is flagged as fake; the model may not be working."

# Maps each label in the verdict distribution to its count column.
VERDICT_COUNT_COLUMNS = {
    "True": "fake_records",
    "False": "real_records",
    "None": "unscored_records",
}

_MAX_BYTES_PER_CHARACTER = 4


def is_recent(as_of: datetime) -> Column:
    """Check whether ``event_date`` is no earlier than a day before ``as_of``. Compares strings without validation."""
    return F.coalesce(
        F.col("event_date") >= format_utc_datetime(in_utc(as_of) - RECENT_WINDOW),
        F.lit(False),
    )


def has_missing_field() -> Column:
    """Check whether title, summary or source is null or empty."""
    return ~(is_non_empty("title") & is_non_empty("summary") & is_non_empty("source"))


def has_short_title(min_length: int = MIN_TITLE_LENGTH) -> Column:
    """Check whether the title is too short. A null title is missing but not short; an empty one is both."""
    # Check the byte length first: it is already known, whereas counting characters scans the whole title.
    may_be_short = F.octet_length("title") < min_length * _MAX_BYTES_PER_CHARACTER
    return F.coalesce(may_be_short & (F.length("title") < min_length), F.lit(False))


def has_invalid_date() -> Column:
    """Check whether ``event_date`` is not a valid ISO 8601 date or date-time."""
    return ~is_iso_date("event_date")


def with_quality_flags(articles: DataFrame, as_of: datetime) -> DataFrame:
    """Add the four quality flags, so that a report's counts can be traced to rows. Flags are never null."""
    return articles.withColumns(
        {
            "is_recent": is_recent(as_of),
            "has_missing_field": has_missing_field(),
            "has_short_title": has_short_title(),
            "has_invalid_date": has_invalid_date(),
        }
    )


def with_rejection_reason(messages: DataFrame) -> DataFrame:
    """Add ``reason``, the first check that a decoded message fails, or null if the message is valid."""
    reason = (
        F.when(F.col("malformed"), "malformed")
        .when(has_missing_field(), "missing_field")
        .when(has_short_title(), "short_title")
        .when(has_invalid_date(), "invalid_date")
    )
    return messages.withColumn("reason", reason)


def quality_count_exprs(as_of: datetime | None) -> list[Column]:
    """Return aggregates that count all rows, recent rows if ``as_of`` is given, and rows with each defect."""
    recent_exprs = (
        [F.count_if(is_recent(as_of)).alias("records_last_24h")] if as_of else []
    )
    return [
        F.count("*").alias("total_records"),
        *recent_exprs,
        F.count_if(has_missing_field()).alias("missing_fields_records"),
        F.count_if(has_short_title()).alias("short_titles_records"),
        F.count_if(has_invalid_date()).alias("invalid_dates_records"),
    ]


def verdict_count_exprs() -> list[Column]:
    """Return aggregates that count the rows where ``is_fake`` is true, false and null."""
    return [
        F.count_if("is_fake").alias("fake_records"),
        F.count_if(~F.col("is_fake")).alias("real_records"),
        F.count_if(F.isnull("is_fake")).alias("unscored_records"),
    ]


def is_silent_model(
    row_count_col: str, fake_count_col: str, min_rows: int = SILENT_MODEL_ROW_THRESHOLD
) -> Column:
    """Check whether the row count exceeds ``min_rows`` while the fake count is zero."""
    return (F.col(row_count_col) > min_rows) & (F.col(fake_count_col) == 0)


def with_audit_status(counts: DataFrame, silent_model: Column) -> DataFrame:
    """Add ``silent_model``, the ``anomalies`` array and ``status`` to aggregated counts."""
    defects = [
        F.when(F.col(name) > 0, F.format_string(message, name))
        for name, message in DEFECT_MESSAGES.items()
    ]
    anomalies = F.array_compact(
        F.array(*defects, F.when(silent_model, SILENT_MODEL_MESSAGE))
    )
    audit_df = counts.withColumns(
        {"silent_model": silent_model, "anomalies": anomalies}
    )
    return audit_df.withColumn(
        "status", F.when(F.size("anomalies") > 0, WARNING).otherwise(SUCCESS)
    )


def audit(
    articles: DataFrame,
    as_of: datetime | None = None,
    by: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return quality counts and audit status per group, or one row for the whole table. Duplicates are counted.

    ``also`` lists extra aggregates to compute in the same scan.
    """
    counts = articles.groupBy(*by).agg(
        *quality_count_exprs(as_of), *verdict_count_exprs(), *also
    )
    return with_audit_status(counts, is_silent_model("total_records", "fake_records"))


def verdict_distribution() -> Column:
    """Return an audit row's verdict counts as a map from label to count, omitting zero counts."""
    counts = F.map_from_arrays(
        F.lit(list(VERDICT_COUNT_COLUMNS)), F.array(*VERDICT_COUNT_COLUMNS.values())
    )
    return F.map_filter(counts, lambda label, count: count > 0)
