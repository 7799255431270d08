"""Score documents with a log-bilinear language model trained on the corpus.

Texts are tokenized on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. The neural model
predicts *units* (word classes): each frequent word has its own unit, and all other words are bucketed by suffix. Within
a unit, a word's probability is proportional to its smoothed count, so the model is a proper distribution over the whole
vocabulary plus one unknown word per suffix bucket.

Every training token is counted and trained on once. The counts stay in a DataFrame regardless of vocabulary size. Only
the most frequent words (the head vocabulary) are broadcast; the rest are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from newssift import sizing
from newssift.llm.log_bilinear import (
    UNITS,
    LogBilinear,
    build_contexts,
    initial_parameters,
)
from newssift.llm.words import (
    CHUNK_BYTES,
    TokenizedTexts,
    to_list_array,
    iter_chunks,
    lengths_to_offsets,
    flatten_bytes,
    segment_sum,
    text_bytes,
)
from newssift.operators.skew import skew_aware_join
from newssift.sources.workspace import materialize

SMOOTHING = 0.1

# Words are never empty, so this sentinel can't collide with one.
_END_OF_TEXT = b""
_SUFFIX_BUCKETS = 1021
_SUFFIX_BYTES = 3
_WORD_UNITS = UNITS - _SUFFIX_BUCKETS - 1
_MAX_HEAD_WORD_LENGTH = 64
_PARAMETER_BLOCKS = 256
_COUNT_LEVELS_PER_DOUBLING = 16


@dataclass(frozen=True)
class _Lexicon:
    """The vocabulary data broadcast to tasks. ``counts`` and ``word_units`` end with an extra end-of-text entry."""

    words: pa.BinaryArray
    counts: np.ndarray
    word_units: np.ndarray
    ending_units: np.ndarray
    unit_masses: np.ndarray

    @classmethod
    def build(cls, head: pa.Table, n_texts: int, suffix_masses: np.ndarray) -> _Lexicon:
        """Assign dedicated units to the most frequent words and number all units by descending frequency."""
        head = head.sort_by([("count", "descending"), ("word", "ascending")])
        words = head["word"].combine_chunks()
        counts = head["count"].to_numpy()
        buckets = _suffix_buckets(words)
        n_dedicated = min(len(words), _WORD_UNITS)
        dedicated_masses = counts[:n_dedicated] + SMOOTHING
        shared_masses = (
            suffix_masses
            - np.bincount(buckets[:n_dedicated], dedicated_masses, _SUFFIX_BUCKETS)
            + SMOOTHING
        )
        masses = np.concatenate(
            [
                shared_masses,
                [n_texts + SMOOTHING],
                dedicated_masses,
                np.zeros(_WORD_UNITS - n_dedicated),
            ]
        )
        order = np.argsort(-masses, kind="stable")
        units = np.argsort(order)
        word_units = np.concatenate(
            [
                units[_SUFFIX_BUCKETS + 1 :][:n_dedicated],
                units[buckets[n_dedicated:]],
                [units[_SUFFIX_BUCKETS]],
            ]
        )
        return cls(
            words,
            np.append(counts, n_texts),
            word_units,
            units[:_SUFFIX_BUCKETS],
            masses[order],
        )

    def tokens(
        self, words: TokenizedTexts, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token units, including end-of-text, and per-text offsets. ``ids`` index ``self.words`` or are -1."""
        units = self.word_units[ids]
        units[ids < 0] = self.ending_units[
            _suffix_buckets(words.values.filter(ids < 0))
        ]
        return np.insert(
            units, words.offsets[1:], self.word_units[-1]
        ), lengths_to_offsets(words.counts + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds the ``count`` of each training ``word``, and ``train_tokens`` is their sum."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    _lexicon: Broadcast
    _parameters: Broadcast

    @classmethod
    def train(
        cls, docs: DataFrame, sync_rounds: int = 2, head_words: int = 1 << 18
    ) -> LanguageModel:
        """Train on the full ``text`` of every row. Null texts are treated as empty, and rows are not deduplicated.

        Documents are hashed into ``sync_rounds`` shards. In each round, tasks train on their partition of one shard,
        and their updates are averaged before the next round. At most ``head_words`` words of up to 64 bytes are
        broadcast, and only those can have dedicated units. Empty input produces a model with an empty vocabulary.
        """
        broadcast = docs.sparkSession.sparkContext.broadcast
        texts = docs.select(text_bytes())
        counts = materialize(_counts(sizing.spread(texts)), "counts")
        words = counts.filter(F.col("word") != _END_OF_TEXT)

        level = F.floor(F.log2("count") * _COUNT_LEVELS_PER_DOUBLING).alias("level")
        aggregations = (
            F.count("*").alias("words"),
            F.sum("count").alias("tokens"),
            F.min("count").alias("least"),
        )
        histogram = words.groupBy(level).agg(*aggregations).collect()
        suffix_masses = np.zeros(_SUFFIX_BUCKETS)
        for bucket, n_distinct, n_tokens, _ in (
            words.groupBy(_suffix_bucket(F.col("word"))).agg(*aggregations).collect()
        ):
            suffix_masses[bucket] = n_tokens + SMOOTHING * n_distinct
        n_texts = (
            counts.filter(F.col("word") == _END_OF_TEXT).agg(F.sum("count")).first()[0]
            or 0
        )

        frequent_words = words.filter(
            F.col("count") >= _head_count_threshold(histogram, head_words)
        )
        head = frequent_words.filter(
            F.length("word") <= _MAX_HEAD_WORD_LENGTH
        ).toArrow()
        lexicon_bc = broadcast(vars(_Lexicon.build(head, n_texts, suffix_masses)))
        parameters = initial_parameters()
        for sync_round in range(sync_rounds):
            shard = texts.filter(
                F.pmod(F.xxhash64("text"), F.lit(sync_rounds)) == sync_round
            )
            parameters = parameters + _average_parameter_updates(
                shard, lexicon_bc, broadcast(parameters), sync_round
            )
        n_tokens = sum(row.tokens for row in histogram) + n_texts
        n_distinct = sum(row.words for row in histogram) + (n_texts > 0)
        return cls(counts, n_tokens, n_distinct, lexicon_bc, broadcast(parameters))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row: ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score`` and ``score``.

        ``score`` is the log10 probability of the full text, and ``unigram_score`` is the same under a smoothed unigram
        model with one unknown word. ``n_known`` counts the tokens seen in training. A null or empty text has only the
        end-of-text token. Null and duplicate ids are passed through, other columns are ignored, and empty input
        produces an empty result.
        """
        texts = sizing.spread(docs.select(F.col("doc_id").cast("bigint"), text_bytes()))
        scored = _score_with_head_vocabulary(texts, self._lexicon, self._parameters)
        scored = materialize(
            scored.withColumn("row", F.monotonically_increasing_id()), "scores"
        )

        # Words outside the head vocabulary were scored as unseen, so correct for their actual counts.
        rare_counts = skew_aware_join(
            scored.select("row", F.explode("rare_words").alias("word")),
            self.counts,
            ["word"],
        )
        log_correction = F.log10(F.col("count") / SMOOTHING + 1).cast("decimal(18, 12)")
        corrections = rare_counts.groupBy("row").agg(
            F.count("*").alias("found"),
            F.sum(log_correction).cast("double").alias("gain"),
        )

        n_tokens = F.col("n_tokens")
        log_counts = F.col("log_counts") + F.coalesce("gain", F.lit(0.0))
        return (
            scored.drop("rare_words")
            .join(corrections, "row", "left")
            .select(
                "doc_id",
                "n_tokens",
                (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
                (log_counts - n_tokens * self._log_mass(unknown_words=1)).alias(
                    "unigram_score"
                ),
                (
                    log_counts
                    - n_tokens * self._log_mass(unknown_words=_SUFFIX_BUCKETS)
                    + F.col("log_lift")
                ).alias("score"),
            )
        )

    def _log_mass(self, unknown_words: int) -> float:
        return math.log10(
            self.train_tokens + SMOOTHING * (self.distinct_tokens + unknown_words)
        )


def _suffix_bucket(word: Column) -> Column:
    """Hash a word's last bytes to a suffix bucket. :func:`_suffix_buckets` is the NumPy equivalent."""
    suffix = F.substring(word, -_SUFFIX_BYTES, _SUFFIX_BYTES)
    return F.conv(F.hex(suffix), 16, 10).cast("int") % _SUFFIX_BUCKETS


def _suffix_buckets(words: pa.BinaryArray) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    suffixes = np.zeros(len(words), np.int64)
    for offset_from_end in range(_SUFFIX_BYTES, 0, -1):
        positions = offsets[1:] - offset_from_end
        suffixes = suffixes * 256 + data.take(positions, mode="clip") * (
            positions >= offsets[:-1]
        )
    return suffixes % _SUFFIX_BUCKETS


def _head_count_threshold(histogram: list[Row], head_words: int) -> float:
    """Return a count threshold met by at most ``head_words`` words. The histogram avoids sorting the vocabulary."""
    threshold = math.inf
    for row in sorted(histogram, reverse=True):
        head_words -= row.words
        if head_words < 0:
            break
        threshold = row.least
    return threshold


def _counts(texts: DataFrame) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, 4 * CHUNK_BYTES):
            yield pa.record_batch(
                TokenizedTexts.split(chunk["text"]).values.value_counts().flatten(),
                ["word", "count"],
            )
            yield pa.record_batch({"word": [_END_OF_TEXT], "count": [len(chunk)]})

    return (
        texts.mapInArrow(count_tokens, "word binary, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def _average_parameter_updates(
    texts: DataFrame, lexicon_bc: Broadcast, parameters_bc: Broadcast, seed: int
) -> np.ndarray:
    """Train on each partition from the same parameters and average the deltas per block, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _Lexicon(**lexicon_bc.value)
        parameters = parameters_bc.value.copy()
        n_tokens = 0
        model = LogBilinear(parameters, lexicon.unit_masses)
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for chunk in iter_chunks(batches):
            words = TokenizedTexts.split(chunk["text"])
            units, offsets = lexicon.tokens(
                words, words.ids_in(lexicon.words[:_WORD_UNITS])
            )
            model.train(units, build_contexts(units, offsets), rng)
            n_tokens += len(units)
        if n_tokens:
            blocks = np.array_split(
                (parameters - parameters_bc.value).astype(np.float16), _PARAMETER_BLOCKS
            )
            deltas = [block.tobytes() for block in blocks]
            yield pa.record_batch(
                {
                    "block": range(len(blocks)),
                    "tokens": [n_tokens] * len(blocks),
                    "change": deltas,
                }
            )

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, weights = {}, {}
        for batch in batches:
            for block, n_tokens, delta in zip(
                batch["block"].to_pylist(), batch["tokens"].to_numpy(), batch["change"]
            ):
                sums[block] = (
                    sums.get(block, 0)
                    + np.frombuffer(delta.as_buffer(), np.float16) * n_tokens
                )
                weights[block] = weights.get(block, 0) + n_tokens
        for block, total in sums.items():
            yield pa.record_batch(
                {
                    "block": [block],
                    "change": [(total / weights[block]).astype(np.float32).tobytes()],
                }
            )

    deltas = texts.mapInArrow(
        train_partition, "block bigint, tokens bigint, change binary"
    ).repartition("block")
    blocks = sorted(
        deltas.mapInArrow(average_deltas, "block bigint, change binary").collect()
    )
    parameters_bc.unpersist()
    if not blocks:
        return np.zeros_like(parameters_bc.value)
    return np.frombuffer(
        b"".join(block.change for block in blocks), np.float32
    ).reshape(parameters_bc.value.shape)


def _score_with_head_vocabulary(
    texts: DataFrame, lexicon_bc: Broadcast, parameters_bc: Broadcast
) -> DataFrame:
    """Return each text's neural log lift, its log counts under the head vocabulary, and its words outside the head."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _Lexicon(**lexicon_bc.value)
        model = LogBilinear(parameters_bc.value, lexicon.unit_masses)
        log_counts = np.log10(lexicon.counts + SMOOTHING)
        for chunk in iter_chunks(batches, 2 * CHUNK_BYTES):
            words = TokenizedTexts.split(chunk["text"])
            ids = words.ids_in(lexicon.words)
            units, offsets = lexicon.tokens(words, ids)
            is_rare = ids < 0
            n_rare = segment_sum(is_rare.astype(np.int64), words.offsets)
            log_count_sums = segment_sum(
                np.where(is_rare, math.log10(SMOOTHING), log_counts[ids]), words.offsets
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": words.counts + 1,
                    "n_known": words.counts - n_rare + (lexicon.counts[-1] > 0),
                    "log_counts": log_count_sums + log_counts[-1],
                    "log_lift": segment_sum(
                        model.log_lift(units, build_contexts(units, offsets)), offsets
                    )
                    / math.log(10),
                    "rare_words": to_list_array(
                        words.values.filter(is_rare), lengths_to_offsets(n_rare)
                    ),
                }
            )

    base_schema = "doc_id bigint, n_tokens bigint, n_known bigint"
    return texts.mapInArrow(
        score_partition,
        f"{base_schema}, log_counts double, log_lift double, rare_words array<binary>",
    )
