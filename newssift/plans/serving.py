"""Load, update and reconcile a restored copy of the snapshot's serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift.jobs import repair, serving
from newssift.operators.copies import UPSERT_KEY, find_sink_mismatches
from newssift.operators.verification import VERIFIED_ARTICLE_SCHEMA
from newssift.schemas import SERVING_FIELDS
from newssift.sources.folders import ParquetTable
from newssift.sources.serving import open_serving_table
from newssift.sources.snapshot import Snapshot


def serving_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the six serving table columns from the lake."""
    return Snapshot(spark, data_dir).table("news_lake").select(*SERVING_FIELDS)


def serving_table_load(
    spark: SparkSession,
    data_dir: str,
    connection: str | None = None,
    name: str = "news_articles",
    first_year: int = 2025,
) -> DataFrame:
    """Rebuild the serving table from the lake and read it back. Rows from ``first_year`` are loaded first.

    ``connection`` is a JDBC URL or a directory, and defaults to a new directory in the workspace.
    """
    snapshot = Snapshot(spark, data_dir)
    table = open_serving_table(spark, connection or snapshot.scratch("database"), name)
    lake_df = snapshot.table("news_lake")
    is_first_year = F.col("year").eqNullSafe(first_year)
    table.append(lake_df.filter(is_first_year))
    table.append(lake_df.filter(~is_first_year))
    return table.read()


def sink_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the articles that differ between the serving table and the lake."""
    snapshot = Snapshot(spark, data_dir)
    return find_sink_mismatches(
        snapshot.table("news_articles"), snapshot.table("news_lake")
    )


def collapse_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the serving table, with one row per article."""
    snapshot = Snapshot(spark, data_dir)
    deduplicated_table = ParquetTable(
        spark, snapshot.scratch("collapsed"), serving.DEDUPLICATED_SCHEMA
    )
    serving.write_deduplicated(snapshot.table("news_articles"), deduplicated_table)
    return deduplicated_table.read()


def article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic's messages into a table of current articles and return it with each row's merge action."""
    snapshot = Snapshot(spark, data_dir)
    current_table = snapshot.new_serving_table()
    serving.write_current_articles(snapshot.table("news_articles"), current_table)
    changes_df = serving.upsert_articles(
        current_table, snapshot.spread("raw_news"), snapshot.classifier()
    )
    merged_df = current_table.read().join(
        changes_df.select(*UPSERT_KEY, "action"), list(UPSERT_KEY), "left"
    )
    return merged_df.fillna("unchanged", ["action"])


def verdict_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all verdicts in the serving table and return row counts by source, old verdict and new verdict."""
    snapshot = Snapshot(spark, data_dir)
    return serving.refresh_verdicts(
        snapshot.restore_serving_table(), snapshot.classifier()
    )


def rescore_unanswered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reclassify rows whose requests to the previous model may have failed, and return the full table."""
    snapshot = Snapshot(spark, data_dir)
    table = snapshot.restore_serving_table()
    return repair.rescore_unanswered(
        table, snapshot.table("model_calls"), snapshot.classifier()
    )


def verify_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each article's verification status, based on satire, fact-checks, verdict and corroboration."""
    snapshot = Snapshot(spark, data_dir)
    verified_table = ParquetTable(
        spark, snapshot.scratch("verified"), VERIFIED_ARTICLE_SCHEMA
    )
    serving.write_verified(
        snapshot.table("news_articles"), snapshot.table("outlets"), verified_table
    )
    return verified_table.read()
