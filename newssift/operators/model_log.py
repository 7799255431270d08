"""Analyze responses, outages and latency in the model's call log. Log rows may be duplicated or missing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newssift.functions.binding import with_columns_no_pushdown
from newssift.functions.dates import run_number, run_start, utc_date
from newssift.functions.strict_json import is_valid_json
from newssift.functions.verdicts import is_flagged, read_verdict
from newssift.operators.skew import skew_aware_join
from newssift.services.classifier import (
    HTTP_ERROR,
    HTTP_OK,
    INVALID_JSON,
    NO_REPLY,
    RetryPolicy,
)
from newssift.sources.workspace import materialize

_CALL_KEY = ("request_id", "attempt")
# Limits the relative rank error of approximate percentiles to 0.1%.
_PERCENTILE_ACCURACY = 1_000


def with_call_error(calls: DataFrame) -> DataFrame:
    """Add ``error``, which is null for a call with status 200 and a valid JSON body."""
    status = F.col("http_status")
    error = F.when(status.isNull(), NO_REPLY).when(status != HTTP_OK, HTTP_ERROR)
    return with_columns_no_pushdown(
        calls, error=error.when(~is_valid_json(F.col("body")), INVALID_JSON)
    )


def decode_logged_verdicts(calls: DataFrame) -> DataFrame:
    """Parse the verdict of every call with status 200. The verdict is null if the body is not valid JSON."""
    ok_responses = calls.filter(F.col("http_status") == HTTP_OK)
    return ok_responses.select(
        *_CALL_KEY, read_verdict("body").alias("is_fake")
    ).distinct()


def resolve_request_outcomes(
    calls: DataFrame, retry_policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Apply the retry policy to determine each logged request's attempt count, response or error, and verdict."""
    succeeded = _succeeded(retry_policy)
    requests = (
        with_call_error(calls)
        .groupBy("request_id")
        .agg(
            F.min(F.when(succeeded, F.struct("attempt", "body"))).alias("success"),
            F.max(
                F.when(F.col("attempt") == retry_policy.attempts, F.col("error"))
            ).alias("last_error"),
        )
    )
    return requests.select(
        "request_id",
        F.coalesce("success.attempt", F.lit(retry_policy.attempts)).alias("attempts"),
        F.col("success.body").alias("response"),
        F.when(F.isnull("success"), F.coalesce("last_error", F.lit(NO_REPLY))).alias(
            "error"
        ),
        is_flagged("success.body").alias("is_fake"),
    )


def find_failed_articles(
    calls: DataFrame, retry_policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Return the distinct ``source`` and ``title`` of requests for which every attempt failed."""
    requests = (
        with_call_error(calls)
        .groupBy("request_id")
        .agg(F.bool_or(_succeeded(retry_policy)).alias("answered"))
    )
    request_articles = calls.select("request_id", "source", "title").distinct()
    return (
        request_articles.join(requests.filter(~F.col("answered")), "request_id")
        .select("source", "title")
        .distinct()
    )


def find_failed_requests(calls: DataFrame) -> DataFrame:
    """Return each ``request_id`` whose attempts so far, including repairs, have all failed, with its attempt count."""
    any_succeeded = F.bool_or(F.isnull("error")).alias("answered")
    requests = (
        with_call_error(calls)
        .groupBy("request_id")
        .agg(any_succeeded, F.max("attempt").alias("attempts"))
    )
    return requests.filter(~F.col("answered")).drop("answered")


def detect_outages(calls: DataFrame) -> DataFrame:
    """Find periods of consecutive six-hourly runs in which more than half of each run's calls failed."""
    run = run_number("called_at").alias("run")
    failed = F.isnotnull("error").alias("failed")
    call_outcomes = with_call_error(calls).select(*_CALL_KEY, run, failed)
    distinct_calls = materialize(call_outcomes.distinct(), "calls")
    outage_runs = (
        distinct_calls.groupBy("run")
        .agg((2 * F.count_if("failed") > F.count("*")).alias("down"))
        .filter("down")
    )
    # Gaps and islands: run minus row number is constant for consecutive runs.
    # The unpartitioned window sorts at most four rows per logged day.
    islands = outage_runs.select(
        "run",
        (F.col("run") - F.row_number().over(Window.orderBy("run"))).alias("stretch"),
    )
    return (
        skew_aware_join(distinct_calls, materialize(islands, "stretches"), ["run"])
        .groupBy("stretch")
        .agg(
            run_start(F.min("run")).alias("outage_start"),
            run_start(F.max("run") + 1).alias("outage_end"),
            F.count("*").alias("calls"),
            F.count_if("failed").alias("failed_calls"),
            F.count_distinct("request_id").alias("requests"),
        )
        .drop("stretch")
    )


def compute_daily_latency(
    calls: DataFrame, retry_policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Compute exact counts of timed calls and timeouts, and approximate p50, p95 and p99 latency, per UTC day."""
    timed_calls = calls.filter(F.isnotnull("latency_ms")).select(
        *_CALL_KEY, utc_date("called_at").alias("call_day"), "latency_ms"
    )
    daily_stats = (
        timed_calls.distinct()
        .groupBy("call_day")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.col("latency_ms") >= retry_policy.timeout_s * 1000).alias(
                "timeouts"
            ),
            F.percentile_approx(
                "latency_ms", [0.5, 0.95, 0.99], _PERCENTILE_ACCURACY
            ).alias("percentiles"),
        )
    )
    percentile_exprs = {
        name: F.col("percentiles")[index]
        for index, name in enumerate(["p50_ms", "p95_ms", "p99_ms"])
    }
    return daily_stats.withColumns(percentile_exprs).drop("percentiles")


def _succeeded(retry_policy: RetryPolicy) -> Column:
    return F.col("attempt").between(1, retry_policy.attempts) & F.isnull("error")
