"""A point-in-time snapshot of the whole system: a directory with one ``<name>.parquet`` table per store."""

from pyspark.sql import DataFrame, SparkSession

from newssift import schemas, sizing
from newssift.services.classifier import Classifier
from newssift.services.standins import build_offline_classifier
from newssift.session import configure
from newssift.sources.lake import Lake
from newssift.sources.landing import Landing
from newssift.sources.serving import ServingTable, open_serving_table
from newssift.sources.topic import FolderTopic
from newssift.sources.workspace import scratch_path

TABLES = {
    "outlets": schemas.OUTLET_SCHEMA,
    "feeds": schemas.FEED_SCHEMA,
    "feed_payloads": schemas.PAYLOAD_SCHEMA,
    "raw_news": schemas.MESSAGE_SCHEMA,
    "news_articles": schemas.SERVING_SCHEMA,
    "news_lake": schemas.LAKE_SCHEMA,
    "model_calls": schemas.MODEL_CALL_SCHEMA,
    "glossary": schemas.GLOSSARY_SCHEMA,
    "model_terms": schemas.MODEL_TERM_SCHEMA,
    "market_terms": schemas.MARKET_TERM_SCHEMA,
    "sector_prices": schemas.SECTOR_PRICE_SCHEMA,
}

_REPLAY_BATCHES = 3


class Snapshot:
    """Reads a snapshot's tables and restores its stores into the workspace for jobs to run against."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table and, if it is small, repartition it across cores to parallelize expensive per-row work."""
        return sizing.spread(self.table(name))

    def landing(self) -> Landing:
        """Return a landing zone backed by the snapshot's payloads."""
        return Landing(self.spark, self.path("feed_payloads"))

    def payloads(self) -> DataFrame:
        """Read the payloads from the landing zone."""
        return self.landing().read()

    def scratch(self, label: str) -> str:
        """Return a new scratch path in the workspace."""
        return scratch_path(self.spark, label)

    def classifier(self) -> Classifier:
        """Build an offline classifier (stub translator and model) from the snapshot's glossary and model terms."""
        return build_offline_classifier(
            self.table("glossary"), self.table("model_terms")
        )

    def new_topic(self) -> FolderTopic:
        """Return a new, empty topic."""
        return FolderTopic(self.spark, self.scratch("topic"))

    def new_serving_table(self) -> ServingTable:
        """Return a handle to a serving table that has not been created yet."""
        return open_serving_table(self.spark, self.scratch("database"))

    def new_lake(self) -> Lake:
        """Create an empty lake."""
        lake = Lake(self.spark, self.scratch("lake"))
        lake.create()
        return lake

    def restore_topic(self, num_batches: int = _REPLAY_BATCHES) -> FolderTopic:
        """Restore the topic so that a stream replays its unread messages out of order over several micro-batches."""
        messages_df = self.table("raw_news")
        files_per_batch = sizing.estimate_task_count(messages_df, 1 / num_batches)
        topic = FolderTopic(self.spark, self.scratch("topic"), files_per_batch)
        topic.restore(
            messages_df.repartition(num_batches * files_per_batch, "message_id")
        )
        return topic

    def restore_landing(self, num_batches: int = _REPLAY_BATCHES) -> Landing:
        """Restore the landing zone so that a stream replays its payloads out of order over several micro-batches."""
        payloads_df = self.table("feed_payloads")
        landing = Landing(
            self.spark,
            self.scratch("landing"),
            "table",
            sizing.estimate_task_count(payloads_df, 1 / num_batches),
        )
        payloads_df.repartition(
            num_batches * landing.files_per_batch, "payload_id"
        ).write.parquet(landing.path)
        return landing

    def restore_serving_table(self) -> ServingTable:
        """Restore the serving table from the snapshot."""
        table = self.new_serving_table()
        table.append(self.table("news_articles"))
        return table

    def restore_lake(self) -> Lake:
        """Restore the lake, keeping each row in its original partition."""
        lake = self.new_lake()
        lake.append(self.table("news_lake"))
        return lake
