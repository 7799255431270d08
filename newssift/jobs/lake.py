"""Lake maintenance jobs: backlog processing, backfill and compaction."""

from pyspark.sql import DataFrame

from newssift.operators.classify import enrich
from newssift.operators.copies import find_rows_missing_from_lake
from newssift.operators.dating import with_date_partitions
from newssift.services.classifier import Classifier
from newssift.sources.lake import Lake
from newssift.sources.workspace import materialize


def append_backlog(
    messages: DataFrame, lake: Lake, classifier: Classifier, load_id: str | None = None
) -> None:
    """Enrich and append unconsumed messages in one batch. Late-arriving articles go to their own date partitions."""
    lake.append(enrich(messages, classifier), load_id)


def backfill_lake(serving_df: DataFrame, lake: Lake) -> DataFrame:
    """Append and return the serving table rows that are missing from the lake. Rerunning appends nothing."""
    missing_df = materialize(
        find_rows_missing_from_lake(serving_df, lake.checkout()), "backfill"
    )
    lake.append(missing_df)
    return missing_df


def compact_lake(lake: Lake) -> None:
    """Compact the lake into a small number of files, partitioned by UTC event date.

    Readers continue to see the old files until all new files are written.
    """
    snapshot_df = lake.checkout()
    lake.replace(snapshot_df, with_date_partitions(snapshot_df))
