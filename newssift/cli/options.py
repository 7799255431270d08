"""Shared CLI options and factories for the data stores and services they configure."""

import json
from argparse import ArgumentParser, Namespace
from dataclasses import dataclass
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from newssift import schemas
from newssift.services.classifier import Classifier
from newssift.services.standins import build_offline_model, build_offline_translator
from newssift.services.web import HttpModel, HttpTranslator
from newssift.sources.calls import CallLog
from newssift.sources.lake import Lake
from newssift.sources.landing import Landing, read_feeds
from newssift.sources.serving import ServingTable, open_serving_table
from newssift.sources.topic import Topic, open_topic
from newssift.streaming.runner import StreamRun

_WEB_SERVICE_CONCURRENCY = 32


def feed_options(parser: ArgumentParser) -> None:
    """Add the feed list and landing zone options."""
    parser.add_argument(
        "--feeds", required=True, help="the feed list, as Parquet or JSON lines"
    )
    parser.add_argument("--payloads", required=True, help="where fetched bodies land")
    parser.add_argument(
        "--layout",
        choices=["table", "files"],
        default="table",
        help="how the bodies are stored",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="how many landed files a stream takes at a time",
    )


def topic_options(parser: ArgumentParser) -> None:
    """Add the article topic options."""
    parser.add_argument(
        "--topic", required=True, help="kafka://host:port/name, or a folder"
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="messages (Kafka) or files (folder) per batch of a stream",
    )
    parser.add_argument(
        "--receipts",
        help="folder that notes finished loads; jobs that publish to Kafka once need it",
    )


def table_options(parser: ArgumentParser) -> None:
    """Add the serving table options."""
    parser.add_argument(
        "--database", required=True, help="a JDBC URL, or a folder of Parquet tables"
    )
    parser.add_argument(
        "--table", default="news_articles", help="name of the serving table"
    )
    parser.add_argument(
        "--jdbc-options",
        type=Path,
        help="JSON file of JDBC options, such as user and password",
    )


def lake_options(parser: ArgumentParser) -> None:
    """Add the data lake path option."""
    parser.add_argument("--lake", required=True, help="folder of the JSON lake")


def service_options(parser: ArgumentParser) -> None:
    """Add the translator and model options."""
    translator_group = parser.add_mutually_exclusive_group(required=True)
    translator_group.add_argument(
        "--translator-url", help="address of the translation service"
    )
    translator_group.add_argument(
        "--glossary", help="Parquet word list of the stand-in translator"
    )
    model_group = parser.add_mutually_exclusive_group(required=True)
    model_group.add_argument("--model-url", help="address of the fake-news model")
    model_group.add_argument(
        "--model-terms", help="Parquet word weights of the stand-in model"
    )
    parser.add_argument(
        "--release",
        default="",
        help="change this when a service changes behind the same address",
    )
    parser.add_argument(
        "--max-calls",
        type=int,
        help=f"most calls at once from the whole cluster; {_WEB_SERVICE_CONCURRENCY} to web services",
    )


def stream_options(parser: ArgumentParser) -> None:
    """Add the streaming checkpoint and trigger options."""
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder in which the stream keeps its progress",
    )
    parser.add_argument(
        "--interval",
        help='such as "30 seconds"; without it the stream ends when all is read',
    )


def report_options(parser: ArgumentParser) -> None:
    """Add the data quality report options."""
    parser.add_argument("--report", required=True, help="path of the JSON report")
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="in UTC; now by default",
    )


@dataclass(frozen=True)
class Setup:
    """Builds data stores and services from a command's parsed arguments."""

    spark: SparkSession
    args: Namespace

    def feeds(self) -> DataFrame:
        """Read the feed list."""
        return read_feeds(self.spark, self.args.feeds)

    def landing(self) -> Landing:
        """Return the landing zone for fetched payloads."""
        return Landing(
            self.spark, self.args.payloads, self.args.layout, self.args.files_per_batch
        )

    def topic(self) -> Topic:
        """Open the article topic."""
        return open_topic(
            self.spark, self.args.topic, self.args.batch_limit, self.args.receipts
        )

    def table(self, name: str | None = None) -> ServingTable:
        """Open the serving table, or the named table in the same database."""
        args = self.args
        properties = (
            json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
        )
        return open_serving_table(
            self.spark, args.database, name or args.table, properties
        )

    def lake(self) -> Lake:
        """Open the data lake."""
        return Lake(self.spark, self.args.lake)

    def classifier(self) -> Classifier:
        """Build a classifier from a translator and a model, each either an HTTP client or an offline implementation."""
        args = self.args
        if args.translator_url:
            translator = HttpTranslator(args.translator_url, args.release)
        else:
            translator = build_offline_translator(
                self.parquet(args.glossary, schemas.GLOSSARY_SCHEMA)
            )
        if args.model_url:
            model = HttpModel(args.model_url, args.release)
        else:
            model = build_offline_model(
                self.parquet(args.model_terms, schemas.MODEL_TERM_SCHEMA)
            )
        default_concurrency = (
            _WEB_SERVICE_CONCURRENCY if args.translator_url or args.model_url else None
        )
        return Classifier(
            translator,
            model,
            max_concurrent_calls=args.max_calls or default_concurrency,
        )

    def calls(self) -> CallLog | None:
        """Return the model call log, or None if it is not configured."""
        return CallLog(self.spark, self.args.calls) if self.args.calls else None

    def run(self) -> StreamRun:
        """Return the streaming checkpoint and trigger configuration."""
        return StreamRun(self.args.checkpoint, self.args.interval)

    def parquet(self, path: str, schema: str) -> DataFrame:
        """Read a Parquet table with the given schema."""
        return self.spark.read.schema(schema).parquet(path)
