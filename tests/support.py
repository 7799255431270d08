"""Test data builders and assertion helpers. All articles, outlets and malformed texts in the tests are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newssift.schemas import ARTICLE_FIELDS, LAKE_SCHEMA, MESSAGE_SCHEMA, SERVING_SCHEMA
from newssift.services.classifier import Classifier, ServiceResponse
from newssift.services.standins import GlossaryTranslator, TermWeightModel

DATE = "2025-03-10T12:00:00"


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def create_df(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row, strict=True)) for row in values],
        to_arrow_schema(struct),
    )
    return spark.createDataFrame(table, struct)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, converting timestamps to UTC and rounding floats to nine decimal places."""

    def normalize(value: object) -> object:
        if isinstance(value, datetime):
            return (
                value.astimezone(timezone.utc)
                if value.tzinfo
                else value.replace(tzinfo=timezone.utc)
            )
        return round(value, 9) if isinstance(value, float) else value

    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        tuple(map(normalize, row))
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    return Counter(rows(result))


def evaluate_expression(
    spark: SparkSession,
    expression: Column,
    inputs: Iterable,
    input_type: str = "string",
) -> dict:
    """Evaluate the expression with the inputs as column ``x`` and return a mapping from input to result."""
    inputs = list(inputs)
    # Force evaluation in a task, as on real data. The optimizer would otherwise evaluate a local relation itself.
    input_df = create_df(
        spark, f"x {input_type}", [(value,) for value in inputs]
    ).coalesce(1)
    result_df = input_df.select(expression.alias("y"))
    return dict(zip(inputs, result_df.toArrow()["y"].to_pylist(), strict=True))


def article(
    title: str | None = "A plain title",
    source: str | None = "Daily",
    summary: str | None = "A summary...",
    date: str | None = DATE,
    is_fake: bool | None = False,
) -> tuple:
    return source, title, summary, date, date, is_fake


def articles(spark: SparkSession, values: Iterable[tuple]) -> DataFrame:
    return create_df(spark, SERVING_SCHEMA, values)


def lake_rows(spark: SparkSession, values: Iterable[tuple]) -> DataFrame:
    return create_df(spark, LAKE_SCHEMA, values)


def message(message_id: int, offset_seconds: float = 0, **fields: object) -> tuple:
    """Build a message with the given article fields, sent ``offset_seconds`` after the start of April 2025."""
    value = json.dumps(dict(zip(ARTICLE_FIELDS, article(**fields)))).encode()
    return message_id, april_timestamp(offset_seconds), value


def april_timestamp(offset_seconds: float) -> datetime:
    return utc("2025-04-01") + timedelta(seconds=offset_seconds)


def messages(spark: SparkSession, values: Iterable[tuple]) -> DataFrame:
    return create_df(spark, MESSAGE_SCHEMA, values)


def get_data_file_mtimes(directory: Path) -> dict[str, int]:
    """Return the modification time of each data file visible to readers, keyed by relative path."""
    paths = (path.relative_to(directory) for path in directory.rglob("part-*"))
    return {
        str(path): (directory / path).stat().st_mtime_ns
        for path in paths
        if not str(path).startswith("_")
    }


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


class RecordingModel:
    """Model stub that flags the word "hoax" and logs every request to a file."""

    def __init__(self, log_path: Path, version: str = "1"):
        self.log, self.version = log_path, version
        log_path.touch()

    def post(self, request: str, timeout_s: float) -> ServiceResponse:
        with self.log.open("a") as log_file:
            log_file.write(f"{request}\n")
        return TermWeightModel({"hoax": 1}).post(request, timeout_s)

    def asked(self) -> list[str]:
        return sorted(
            json.loads(line)["text"] for line in self.log.read_text().splitlines()
        )


def make_hoax_classifier(
    log_path: Path | None = None, version: str = "1"
) -> Classifier:
    model = (
        RecordingModel(log_path, version) if log_path else TermWeightModel({"hoax": 1})
    )
    return Classifier(GlossaryTranslator({"canular": "hoax"}), model)


class FailingSink:
    """Sink or topic stub that raises ConnectionError on every write."""

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        raise ConnectionError("the sink is down")

    publish = append
