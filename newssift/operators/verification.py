"""Assign each article a verification status based on all stored evidence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newssift.functions.binding import with_columns_no_pushdown
from newssift.functions.text import MIN_HEADLINE_LENGTH, normalize_title, is_non_empty
from newssift.operators.fact_checks import match_fact_checks
from newssift.operators.skew import skew_aware_join
from newssift.sources.workspace import materialize

VERIFIED_ARTICLE_SCHEMA = "source string, title string, model_verdict boolean, fact_checks bigint, other_outlets bigint, status string"


def verify_articles(articles: DataFrame, outlets: DataFrame) -> DataFrame:
    """Return the evidence and ``status`` for each source and title from a known outlet, excluding fact-checkers.

    The evidence is the ``model_verdict`` (fake if any copy is), the number of ``fact_checks`` that quote the title, and
    the number of other press outlets that published the headline (``other_outlets``). The status is the first match
    among ``satire``, ``disputed`` by a fact-check, ``flagged`` by the model, ``corroborated``, ``passed`` by the model,
    and ``unchecked``.
    """
    verdict = F.bool_or("is_fake").alias("model_verdict")
    titles = (
        articles.filter(is_non_empty("title")).groupBy("source", "title").agg(verdict)
    )
    publishers = outlets.filter(F.col("category") != "factcheck").select(
        "source", "category"
    )
    headlines = materialize(
        with_columns_no_pushdown(
            skew_aware_join(titles, publishers, ["source"]),
            headline=normalize_title("title"),
        ),
        "articles",
    )

    is_press = F.col("category") == "press"
    press_headlines = headlines.filter(
        is_press & (F.length("headline") >= MIN_HEADLINE_LENGTH)
    )
    outlet_counts = materialize(
        press_headlines.groupBy("headline").agg(
            F.count_distinct("source").alias("carriers")
        ),
        "carriers",
    )
    claim_key = F.col("claim_source").alias("source"), F.col("claim_title").alias(
        "title"
    )
    check_counts = (
        match_fact_checks(articles, outlets)
        .groupBy(*claim_key)
        .agg(F.count("*").alias("fact_checks"))
    )

    evidence = skew_aware_join(headlines, outlet_counts, ["headline"], "left").join(
        check_counts, ["source", "title"], "left"
    )
    evidence = evidence.withColumn(
        "other_outlets", F.col("carriers") - is_press.cast("int")
    ).fillna(0)
    status = (
        F.when(F.col("category") == "satire", "satire")
        .when(F.col("fact_checks") > 0, "disputed")
        .when(F.col("model_verdict"), "flagged")
        .when(F.col("other_outlets") > 0, "corroborated")
        .when(~F.col("model_verdict"), "passed")
        .otherwise("unchecked")
    )
    return evidence.select(
        "source",
        "title",
        "model_verdict",
        "fact_checks",
        "other_outlets",
        status.alias("status"),
    )
