"""Test that incremental audits match full-table audits. All rows are synthetic."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from newssift.jobs import report
from newssift.jobs.report import IncrementalAuditor, report_quality
from newssift.sources.serving import open_serving_table
from tests.support import april_timestamp, article, articles

SECONDS_PER_HOUR = 3600
DATES = [
    None,
    "",
    "soon",
    "2025-03-31",
    "2025-03-31T06:00",
    "2025-03-31T06:00:00",
    "2025-03-31T12:00:00Z",
    "2999",
]
EDGE_CASE_ROWS = [
    *(article(date=date) for date in DATES * 2),
    article(None, None, None, is_fake=None),
    article(""),
]


@pytest.fixture
def table(spark, tmp_path):
    return open_serving_table(spark, f"{tmp_path}/a database")


@pytest.fixture
def checked_report(spark, tmp_path, table):
    auditor = IncrementalAuditor(
        april_timestamp(hours * SECONDS_PER_HOUR) for hours in (0, 6, 12, 18)
    )

    def run_and_compare_audits(hours):
        as_of = april_timestamp(hours * SECONDS_PER_HOUR)
        incremental_report = report_quality(
            spark, table, as_of, f"{tmp_path}/series.json", auditor
        )
        full_report = report_quality(spark, table, as_of, f"{tmp_path}/alone.json")
        assert {**incremental_report, "reason": None} == {**full_report, "reason": None}
        return incremental_report

    return run_and_compare_audits


@pytest.mark.parametrize("times_ahead", [1, 64])
def test_counts_accumulate_across_edge_case_duplicate_and_empty_batches(
    spark, table, checked_report, monkeypatch, times_ahead
):
    monkeypatch.setattr(report, "_MOST_TIMES_AHEAD", times_ahead)
    recent_counts = []
    for hours, batch in [
        (0, []),
        (6, EDGE_CASE_ROWS),
        (12, [article(is_fake=True)]),
        (18, EDGE_CASE_ROWS),
    ]:
        table.append(articles(spark, batch))
        recent_counts.append(checked_report(hours)["metrics"]["records_last_24h"])
    assert recent_counts == [0, 8, 6, 8]
    assert [
        checked_report(hours)["metrics"]["records_last_24h"] for hours in (18, 0, 7)
    ] == [8, 20, 12]


def test_audit_excludes_replaced_rows(spark, table, checked_report):
    table.append(articles(spark, EDGE_CASE_ROWS))
    assert checked_report(0)["status"] == "WARNING"
    table.replace(table.checkout(), articles(spark, [article()]))
    assert checked_report(6)["status"] == "SUCCESS"


def test_failed_audit_does_not_affect_later_audits(spark, table, checked_report):
    assert checked_report(0)["status"] == "FAILED"
    table.append(articles(spark, EDGE_CASE_ROWS))
    checked_report(6)
    audited_files = set(table.read().inputFiles())
    table.append(articles(spark, [article()]))
    new_file = Path(
        unquote(urlparse(min(set(table.read().inputFiles()) - audited_files)).path)
    )
    original_bytes = new_file.read_bytes()
    new_file.write_bytes(b"made up and no Parquet")
    assert checked_report(12)["status"] == "FAILED"
    new_file.write_bytes(original_bytes)
    assert checked_report(18)["metrics"]["total_records"] == len(EDGE_CASE_ROWS) + 1
