"""Cluster news articles into topics.

Topics are found by spherical k-means on IDF-weighted bag-of-words vectors. Every iteration reads every article, and
words are hashed into a fixed number of buckets, so none are dropped regardless of vocabulary size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.functions.binding import bind, with_columns_no_pushdown
from newssift.functions.literals import literal_array
from newssift.functions.markup import html_to_text
from newssift.functions.text import words
from newssift.operators.skew import skew_aware_join
from newssift.schemas import GLOSSARY_SCHEMA, MARKET_TERM_SCHEMA
from newssift.sources.folders import create_empty_df
from newssift.sources.workspace import materialize

_HASH_BUCKETS = 1 << 18
_LANGUAGES = ("english", "french")
_KMEANS_ITERATIONS = 6
_TERMS_PER_TOPIC = 8
# Down-weight the names of companies, people and places, which would otherwise each form their own topic.
_PROPER_NOUN_WEIGHT = 0.2
# Minimum cosine similarity between a topic and a sector's terms for the topic to be assigned to that sector.
_MIN_SECTOR_SIMILARITY = 0.3
# Number of articles sampled for centroid initialization. The k-means iterations read the full dataset.
_INIT_SAMPLE_SIZE = 1000
_INIT_CANDIDATES_PER_TOPIC = 30


def assign_topics(
    articles: DataFrame,
    num_topics: int = 12,
    glossary: DataFrame | None = None,
    market_terms: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct source, title and summary with its ``topic``, similarity, and the topic's terms and sector.

    Matching is case-insensitive, and words in the ``glossary`` are translated to English so that topics span languages.
    With ``market_terms``, one topic is seeded from the terms of each sector found in the articles. The rest, up to
    ``num_topics``, are seeded from articles far from any centroid. Articles with no distinguishing words get no topic.
    """
    spark = articles.sparkSession
    glossary = create_empty_df(spark, GLOSSARY_SCHEMA) if glossary is None else glossary
    market_terms = (
        create_empty_df(spark, MARKET_TERM_SCHEMA)
        if market_terms is None
        else market_terms
    )
    deduped = articles.groupBy("source", "title", "summary").agg(
        F.count("*").alias("records")
    )
    deduped = materialize(
        deduped.withColumn("article", F.monotonically_increasing_id()), "articles"
    )
    tokens = materialize(_extract_tokens(deduped, glossary), "words")
    bags = materialize(
        tokens.groupBy("article").agg(
            F.sort_array(F.collect_set("bucket")).alias("buckets")
        ),
        "bags",
    )

    weights = _compute_idf_weights(tokens, bags)
    sectors, sector_vectors = _build_sector_vectors(market_terms, glossary, weights)
    centroids = _init_centroids(bags, weights, sector_vectors, num_topics)
    for _ in range(_KMEANS_ITERATIONS):
        model = spark.sparkContext.broadcast((weights, centroids))
        centroids = _update_centroids(bags, model)
        model.destroy()

    predictions = bags.select(
        "article",
        _nearest_centroid(spark.sparkContext.broadcast((weights, centroids))).alias(
            "nearest"
        ),
    )
    similarities = centroids @ sector_vectors.T
    topic_sectors = [
        sectors[row.argmax()] if row.max(initial=0) >= _MIN_SECTOR_SIMILARITY else None
        for row in similarities
    ]
    assigned = (
        deduped.join(predictions, "article", "left")
        .select(*deduped.columns, "nearest.*")
        .drop("article")
    )
    terms, sector = (
        literal_array(values, "string")
        for values in (_get_top_terms(tokens, centroids), topic_sectors)
    )
    return assigned.withColumns(
        {"topic_terms": F.get(terms, "topic"), "sector": F.get(sector, "topic")}
    )


@dataclass(frozen=True)
class _SparseVectors:
    """L2-normalized article vectors in sparse COO format: ``values[i]`` is at ``(rows[i], buckets[i])``."""

    count: int
    rows: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, bags: pa.ListArray, weights: np.ndarray) -> _SparseVectors:
        rows = pc.list_parent_indices(bags).to_numpy()
        buckets = bags.flatten().to_numpy()
        norms = np.sqrt(np.bincount(rows, weights[buckets] ** 2, len(bags)))
        return cls(
            len(bags), rows, buckets, weights[buckets] / np.maximum(norms, 1e-9)[rows]
        )

    def likeness(self, centroid: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * centroid[self.buckets], self.count)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        similarities = np.array([self.likeness(centroid) for centroid in centroids])
        return similarities.argmax(axis=0), similarities.max(axis=0)

    def dense(self, row: int) -> np.ndarray:
        return np.bincount(
            self.buckets[self.rows == row], self.values[self.rows == row], _HASH_BUCKETS
        )


def _translate_and_hash_words(df: DataFrame, glossary: DataFrame) -> DataFrame:
    """Replace each ``word`` with the words of its English translation, if any, and add their hash ``bucket``."""
    joined = skew_aware_join(df, glossary, ["word"], "left")
    translated = joined.withColumn(
        "word", F.explode(F.coalesce(words("english"), F.array("word")))
    ).drop("english")
    return translated.withColumn("bucket", F.pmod(F.hash("word"), F.lit(_HASH_BUCKETS)))


def _extract_tokens(articles: DataFrame, glossary: DataFrame) -> DataFrame:
    """Return one row per token, excluding stop words and flagging likely proper nouns."""

    def tokenize(text: Column) -> Column:
        # Capitalization doesn't indicate a proper noun in title-case or all-caps text.
        in_sentence_case = text.rlike(r"(?<!\p{L})\p{Ll}{5}")
        raw_tokens = F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0)
        return F.struct(
            raw_tokens.alias("written"), in_sentence_case.alias("in_sentence_case")
        )

    tokenized_fields = F.array(
        tokenize(F.col("title")), bind(html_to_text(F.col("summary")), tokenize)
    )
    exploded = articles.select("article", F.inline(tokenized_fields)).withColumn(
        "written", F.explode("written")
    )
    is_proper_noun = F.col("in_sentence_case") & (F.col("written") != F.col("word"))
    tokens = with_columns_no_pushdown(exploded, word=F.lower("written")).select(
        "article", "word", is_proper_noun.alias("as_name")
    )
    stop_words = {
        word
        for language in _LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    }
    stop_words_sql = ", ".join(
        f"'{word}'" for word in sorted(stop_words) if word.isalpha()
    )
    return _translate_and_hash_words(tokens, glossary).filter(
        f"word NOT IN ({stop_words_sql})"
    )


def _compute_idf_weights(tokens: DataFrame, bags: DataFrame) -> np.ndarray:
    """Compute each bucket's inverse document frequency, down-weighted by its share of proper nouns."""
    doc_freqs = (
        bags.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
    )
    proper_noun_shares = tokens.groupBy("bucket").agg(
        F.avg(F.col("as_name").cast("int")).alias("name_share")
    )
    weight = F.log(bags.count() / F.col("count")) * (
        1 - (1 - _PROPER_NOUN_WEIGHT) * F.col("name_share")
    )
    weight_table = (
        doc_freqs.join(proper_noun_shares, "bucket")
        .select("bucket", weight.alias("weight"))
        .toArrow()
    )
    weights = np.zeros(_HASH_BUCKETS, np.float32)
    weights[weight_table["bucket"].to_numpy()] = weight_table["weight"].to_numpy()
    return weights


def _build_sector_vectors(
    terms: DataFrame, glossary: DataFrame, weights: np.ndarray
) -> tuple[list[str], np.ndarray]:
    """Return the sectors whose terms occur in the articles, and a normalized term vector for each."""
    hashed = _translate_and_hash_words(
        terms.filter(F.isnotnull("sector")).select(
            "sector", F.col("term").alias("word")
        ),
        glossary,
    )
    sector_buckets = sorted(
        hashed.groupBy("sector").agg(F.collect_set("bucket")).collect()
    )
    sectors = [
        (sector, buckets)
        for sector, buckets in sector_buckets
        if weights[buckets].any()
    ]
    vectors = np.zeros((len(sectors), _HASH_BUCKETS))
    for vector, (_, buckets) in zip(vectors, sectors):
        vector[buckets] = weights[buckets] > 0
    return [sector for sector, _ in sectors], _l2_normalize(vectors)


def _init_centroids(
    bags: DataFrame, weights: np.ndarray, seeds: np.ndarray, num_topics: int
) -> np.ndarray:
    """Extend the seed centroids by greedily adding the poorly covered article that maximizes total similarity."""
    sample_bags = (
        bags.select("buckets")
        .orderBy(F.xxhash64("buckets"))
        .limit(_INIT_SAMPLE_SIZE)
        .toArrow()
    )
    sample = _SparseVectors.of(sample_bags["buckets"].combine_chunks(), weights)
    centroids = list(seeds)
    while len(centroids) < num_topics:
        _, similarity = sample.nearest(np.array([np.zeros(_HASH_BUCKETS), *centroids]))
        farthest_half = np.argsort(similarity, kind="stable")[: sample.count // 2 + 1]
        candidates = map(
            sample.dense,
            farthest_half[:: len(farthest_half) // _INIT_CANDIDATES_PER_TOPIC + 1],
        )
        best = max(
            candidates,
            key=lambda vector: np.maximum(sample.likeness(vector), similarity).sum(),
            default=None,
        )
        centroids.append(np.zeros(_HASH_BUCKETS) if best is None else best)
    return _l2_normalize(np.array(centroids))


def _update_centroids(bags: DataFrame, model: Broadcast) -> np.ndarray:
    """Run one k-means iteration, moving each centroid to the normalized mean of its assigned articles."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, centroids = model.value
        sums = np.zeros(centroids.size)
        for batch in batches:
            vectors = _SparseVectors.of(batch["buckets"], weights)
            cluster_ids, similarity = vectors.nearest(centroids)
            # Assign articles that share no words with any centroid by hash, so their words still contribute.
            cluster_ids = np.where(
                similarity > 0, cluster_ids, batch["draw"].to_numpy() % len(centroids)
            )
            np.add.at(
                sums,
                cluster_ids[vectors.rows] * _HASH_BUCKETS + vectors.buckets,
                vectors.values,
            )
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": indices, "value": sums[indices]})

    partial_sums = bags.select("buckets", F.hash("buckets").alias("draw")).mapInArrow(
        sum_partition, "cell bigint, value double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros_like(model.value[1])
    sums.flat[totals["cell"].to_numpy()] = totals["value"].to_numpy()
    return _l2_normalize(sums)


def _nearest_centroid(model: Broadcast) -> Column:
    @F.arrow_udf("topic int, topic_fit double")
    def predict_topic(bags: pa.Array) -> pa.Array:
        weights, centroids = model.value
        topic, score = _SparseVectors.of(bags, weights).nearest(centroids)
        columns = [
            pa.array(topic, pa.int32(), mask=score <= 0),
            pa.array(np.minimum(score, 1.0), mask=score <= 0),
        ]
        return pa.StructArray.from_arrays(columns, ["topic", "topic_fit"])

    return predict_topic("buckets")


def _get_top_terms(tokens: DataFrame, centroids: np.ndarray) -> list[str]:
    """For each centroid, return the most frequent word in each of its highest-weighted buckets."""
    top_indices = (
        np.argsort(-centroid, kind="stable")[:_TERMS_PER_TOPIC]
        for centroid in centroids
    )
    top_buckets = [
        buckets[centroid[buckets] > 0].tolist()
        for centroid, buckets in zip(centroids, top_indices)
    ]
    counts = (
        tokens.filter(F.col("bucket").isin(sum(top_buckets, [])))
        .groupBy("bucket", "word")
        .count()
    )
    word_by_bucket = dict(
        counts.groupBy("bucket").agg(F.max(F.struct("count", "word"))["word"]).collect()
    )
    return [
        " ".join(word_by_bucket[bucket] for bucket in buckets)
        for buckets in top_buckets
    ]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (
        vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    ).astype(np.float32)
