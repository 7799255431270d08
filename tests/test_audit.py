import json

import pytest

from newssift.jobs.report import report_quality
from newssift.operators.audit import audit, with_quality_flags
from newssift.plans import quality
from newssift.sources.serving import open_serving_table
from tests.support import article, articles, physical_plan, rows, utc

AS_OF = utc("2025-03-11")


def test_missing_field_and_short_title_flags_are_independent(spark):
    expected_by_title = {
        None: (True, False),
        "": (True, True),
        " ": (False, True),
        "📈📈📈📈": (False, True),
        "abcde": (False, False),
    }
    flagged_df = with_quality_flags(
        articles(spark, map(article, expected_by_title)), AS_OF
    )
    assert rows(flagged_df.select("has_missing_field", "has_short_title")) == list(
        expected_by_title.values()
    )


def test_is_recent_compares_date_strings_lexicographically(spark):
    expected_by_date = {
        "2025-03-10T00:00:00+14:00": (True, False),
        "2025-03-09T23:59:59-12:00": (False, False),
        "2025-03-10": (False, False),
        "2035-01-01": (True, False),
        "hier": (True, True),
        None: (False, True),
    }
    flagged_df = with_quality_flags(
        articles(spark, [article(date=text) for text in expected_by_date]), AS_OF
    )
    assert rows(flagged_df.select("is_recent", "has_invalid_date")) == list(
        expected_by_date.values()
    )


@pytest.mark.parametrize(
    ("real", "fake", "silent"),
    [(0, 0, False), (10, 0, False), (11, 0, True), (11, 1, False)],
)
def test_silent_model_warning_requires_over_ten_rows_and_no_fakes(
    spark, real, fake, silent
):
    audit_df = audit(
        articles(spark, [article()] * real + [article(is_fake=True)] * fake), AS_OF
    )
    status = "WARNING" if silent else "SUCCESS"
    assert rows(audit_df.select("total_records", "silent_model", "status")) == [
        (real + fake, silent, status)
    ]


def test_anomalies_are_ordered_and_include_counts(spark):
    invalid_records = (
        [article(source=None, summary="")] * 2
        + [article("abc")] * 3
        + [article(date="hier")] * 7
    )
    [(anomalies,)] = rows(audit(articles(spark, invalid_records)).select("anomalies"))
    assert [message.split()[0] for message in anomalies] == ["2", "3", "7", "No"]


def test_report_is_overwritten_even_when_table_is_unreadable(spark, tmp_path):
    path = tmp_path / "reports/quality.json"
    table = open_serving_table(spark, str(tmp_path))
    table.append(articles(spark, [article()] * 29 + [article(is_fake=True)] * 6))
    report_quality(spark, table, AS_OF, str(path))
    metrics = {
        "total_records": 35,
        "records_last_24h": 35,
        "missing_fields_records": 0,
        "short_titles_records": 0,
        "invalid_dates_records": 0,
        "is_fake_distribution": {"False": 29, "True": 6},
    }
    data_quality = {"status": "SUCCESS", "metrics": metrics, "anomalies_detected": []}
    assert json.loads(path.read_text()) == {
        "timestamp": "2025-03-11T00:00:00",
        "data_quality": data_quality,
    }

    (tmp_path / "news_articles/part-broken.parquet").write_text(
        "made up to be unreadable"
    )
    for connection in (
        str(tmp_path),
        str(tmp_path / "nowhere"),
        "jdbc:unknown:nowhere",
    ):
        failed_report = report_quality(
            spark, open_serving_table(spark, connection), AS_OF, str(path)
        )
        assert json.loads(path.read_text())["data_quality"] == failed_report
        assert (
            failed_report["status"],
            len(failed_report["anomalies_detected"]),
            "metrics" in failed_report,
        ) == ("FAILED", 1, False)
        assert failed_report["reason"]


def test_reported_distribution_matches_table(spark, data_dir):
    [(timestamp, _, total, distribution)] = rows(quality.report_write(spark, data_dir))
    assert timestamp == "2025-04-01T00:00:00"
    assert json.loads(distribution) == dict(
        rows(quality.is_fake_distribution(spark, data_dir))
    )
    assert sum(json.loads(distribution).values()) == total


def test_audit_uses_single_scan_with_column_pruning(spark, data_dir):
    plan = physical_plan(quality.quality_by_source(spark, data_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), "Python" in plan) == (
        1,
        1,
        False,
    )
    assert "ReadSchema: struct<title:string>" in physical_plan(
        quality.short_titles_records(spark, data_dir)
    )
