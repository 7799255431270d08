"""Find pairs of sources that sent the same headline within a day of each other.

Messages on the same UTC day are always within the window, and across midnight only the last of one day and the first
of the next matter. Two timestamps per source, headline and day therefore give an exact result, regardless of the
number of duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.functions.dates import is_within_duration, period_number
from newssift.functions.text import is_non_empty
from newssift.operators.headlines import CORROBORATION_WINDOW, with_headline
from newssift.operators.skew import skew_aware_join

DAILY_OCCURRENCE_SCHEMA = "headline string, source string, day bigint, first_sent timestamp, last_sent timestamp"

_SOURCE_BLOCKS = 16
_HEADLINE_BUCKETS = 16


def aggregate_daily_occurrences(messages: DataFrame) -> DataFrame:
    """Aggregate decoded messages to the first and last send time per headline, source and day."""
    day = period_number("sent_at", CORROBORATION_WINDOW).alias("day")
    grouped = with_headline(messages.filter(is_non_empty("source"))).groupBy(
        "headline", "source", day
    )
    return grouped.agg(
        F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent")
    )


def find_unreported_pairs(
    new_df: DataFrame, history_df: DataFrame, reported_df: DataFrame
) -> DataFrame:
    """Return the unreported ``headline, source_a, source_b`` rows produced by new daily occurrences.

    ``history_df`` must include ``new_df``. Each pair has its headline's ``bucket``. Only the new occurrences' buckets,
    and their days and the adjacent days, are read.
    """
    days, buckets = new_df.agg(F.collect_set("day"), F.collect_set(_bucket())).first()
    headlines = new_df.select("headline").distinct()
    pruned_history = history_df.filter(
        F.col("day").isin(sorted({day + shift for day in days for shift in (-1, 0, 1)}))
    )
    pairs = _find_pairs_within_window(
        new_df, skew_aware_join(pruned_history, headlines, ["headline"], "semi")
    )
    reported_pairs = skew_aware_join(
        reported_df.filter(F.col("bucket").isin(buckets)),
        headlines,
        ["headline"],
        "semi",
    )
    return pairs.join(reported_pairs, pairs.columns, "anti").withColumn(
        "bucket", _bucket()
    )


def _bucket() -> Column:
    return F.pmod(F.hash("headline"), F.lit(_HEADLINE_BUCKETS))


def _find_pairs_within_window(new_df: DataFrame, history_df: DataFrame) -> DataFrame:
    probes = new_df.select(
        "headline",
        F.explode(F.sequence(F.col("day") - 1, F.col("day") + 1)).alias("day"),
        F.struct("source", "first_sent", "last_sent").alias("new"),
    )
    # Salt the join key with a hash of the source, so that a headline with many sources is spread across tasks.
    salted = history_df.withColumn(
        "block", F.pmod(F.hash("source"), F.lit(_SOURCE_BLOCKS))
    )
    salted_keys = salted.select("headline", "day", "block").distinct()
    candidates = probes.join(salted_keys, ["headline", "day"]).join(
        salted, ["headline", "day", "block"]
    )
    matches = candidates.filter(
        (F.col("source") != F.col("new.source"))
        & is_within_duration("last_sent", "new.first_sent", CORROBORATION_WINDOW)
        & is_within_duration("new.last_sent", "first_sent", CORROBORATION_WINDOW)
    )
    source_a = F.least("source", "new.source")
    source_b = F.greatest("source", "new.source")
    return matches.select(
        "headline", source_a.alias("source_a"), source_b.alias("source_b")
    ).distinct()
