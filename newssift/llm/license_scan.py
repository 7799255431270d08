"""Detect license notices with an exact set-similarity join between text blocks and templates.

A block *contains* a template if it has at least a given fraction of the template's distinct words, in any order. Blocks
overlap by half, and the stride is at least as long as any template, so every notice fits within some block. Words are
ordered by corpus frequency, rarest first. Two sets with enough overlap must then share a word in their prefixes, so
only the prefixes are joined; length and positional filters prune more candidates before the exact overlap is computed
(Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).

Texts are read once and never shuffled. Blocks keep only words in the template vocabulary, since no other word can
contribute to an overlap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift import sizing
from newssift.functions.binding import with_columns_no_pushdown
from newssift.functions.literals import literal_array, literal_table
from newssift.llm.words import (
    ASCII_NON_ALPHANUMERICS,
    TokenizedTexts,
    to_list_array,
    iter_chunks,
    lengths_to_offsets,
    segment_positions,
    text_bytes,
)
from newssift.sources.workspace import materialize

_MIN_HALF_BLOCK = 32
# Limits the size of the template index, which is broadcast.
_MAX_TEMPLATE_WORDS = 100_000


@dataclass(frozen=True)
class Template:
    """The text of a license notice. If ``key_phrase`` is set, the scan also reports exact phrase match positions."""

    label: str
    text: str
    key_phrase: bool = False


# Names of common licenses and the opening sentences of their standard notices.
TEMPLATES = (
    Template("mit", "under the MIT license", key_phrase=True),
    Template("apache-2", "Apache License, Version 2", key_phrase=True),
    Template("cc-by-nc", "CC BY-NC", key_phrase=True),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    Template(
        "apache-2",
        "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
    ),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("cc0", "CC0 Public Domain Dedication"),
    Template("gpl", "GNU General Public License"),
    Template("lgpl", "Lesser General Public License"),
    Template("agpl", "Affero General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("all-rights-reserved", "All rights reserved"),
)


class LicenseScanner:
    """Scan each row's ``text`` for blocks that contain at least ``percent`` of a template's distinct words.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A to Z lowercased. Texts are not truncated,
    and a null text is treated as empty. Rows are scanned independently, so null and duplicate ids are passed through.
    Other columns are ignored, and empty input produces empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        templates: Sequence[Template] = TEMPLATES,
        percent: int = 80,
    ):
        words = TokenizedTexts.split(
            pa.array([template.text for template in templates], pa.string()),
            ASCII_NON_ALPHANUMERICS,
        )
        if not (
            words.counts.all()
            and 0 < len(words.values) <= _MAX_TEMPLATE_WORDS
            and 0 < percent <= 100
        ):
            raise ValueError(
                f"give templates that have words, at most {_MAX_TEMPLATE_WORDS}, and 1 to 100 percent"
            )
        vocabulary = words.values.unique()
        template_tokens = np.split(words.ids_in(vocabulary), words.offsets[1:-1])
        stride = max(int(words.counts.max()), _MIN_HALF_BLOCK)

        self._texts = materialize(
            _split_into_blocks(docs, vocabulary, stride), "blocks"
        )
        blocks = self._texts.select("row", "doc_id", F.inline("blocks"))
        ranks = _rank_tokens_by_rarity(blocks, len(vocabulary), stride)
        indexed_templates = [
            _IndexedTemplate.of(i, *pair, ranks, percent)
            for i, pair in enumerate(zip(templates, template_tokens))
        ]
        self._matches = _containment_join(blocks, indexed_templates, ranks, stride)

    def blocks(self) -> DataFrame:
        """Return one row per matching block and template.

        The columns are ``doc_id``, the block's ``start`` as a zero-based word offset, the ``template`` index and
        ``label``, the ``containment``, and the ``phrase_starts`` of a key phrase in the block's first half.
        """
        return self._matches.drop("row")

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``n_words``, sorted ``labels`` and the maximum containment as ``score`` per input row.

        ``n_phrases`` counts key phrase matches, ``first_phrase`` and ``last_phrase`` are the first and last of their
        start positions or null, and ``phrase_labels`` holds their labels. Rows without a match have empty arrays and a
        score of 0.
        """
        starts = F.col("phrase_starts")
        match_summary = self._matches.groupBy("row").agg(
            F.sort_array(F.collect_set("label")).alias("labels"),
            F.max("containment").alias("score"),
            F.sum(F.size(starts)).alias("n_phrases"),
            F.min(F.array_min(starts)).alias("first_phrase"),
            F.max(F.array_max(starts)).alias("last_phrase"),
            F.sort_array(
                F.collect_set(F.when(F.size(starts) > 0, F.col("label")))
            ).alias("phrase_labels"),
        )
        defaults = {
            "labels": F.array(),
            "score": F.lit(0.0),
            "n_phrases": F.lit(0),
            "phrase_labels": F.array(),
        }
        joined = (
            self._texts.select("row", "doc_id", "n_words")
            .join(match_summary, "row", "left")
            .drop("row")
        )
        return joined.withColumns(
            {name: F.coalesce(name, value) for name, value in defaults.items()}
        )


def _split_into_blocks(
    docs: DataFrame, vocabulary: pa.BinaryArray, stride: int
) -> DataFrame:
    """Return each text's ``n_words`` and ``blocks``: a ``start``, in-vocabulary ``tokens`` and their positions."""

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = TokenizedTexts.split(chunk["text"], ASCII_NON_ALPHANUMERICS)
            ids = words.ids_in(vocabulary)
            hits = np.flatnonzero(ids >= 0)

            blocks_per_text = -(-words.counts // stride)
            starts_in_text = segment_positions(blocks_per_text) * stride
            block_starts = (
                np.repeat(words.offsets[:-1], blocks_per_text) + starts_in_text
            )
            block_ends = np.minimum(
                block_starts + 2 * stride, np.repeat(words.offsets[1:], blocks_per_text)
            )
            first_hits = np.searchsorted(hits, block_starts)
            sizes = np.searchsorted(hits, block_ends) - first_hits
            token_indices = hits[
                np.repeat(first_hits, sizes) + segment_positions(sizes)
            ]

            positions = (token_indices - np.repeat(block_starts, sizes)).astype(
                np.int32
            )
            offsets = lengths_to_offsets(sizes)
            fields = {
                "start": starts_in_text,
                "tokens": to_list_array(ids[token_indices], offsets),
                "places": to_list_array(positions, offsets),
            }
            blocks = to_list_array(
                pa.record_batch(fields).to_struct_array(),
                lengths_to_offsets(blocks_per_text),
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_words": words.counts, "blocks": blocks}
            )

    texts = sizing.spread(docs.select(F.col("doc_id").cast("bigint"), text_bytes()))
    block_type = "struct<start: bigint, tokens: array<int>, places: array<int>>"
    split_texts = texts.mapInArrow(
        split_partition, f"doc_id bigint, n_words bigint, blocks array<{block_type}>"
    )
    return split_texts.withColumn("row", F.monotonically_increasing_id())


def _rank_tokens_by_rarity(
    blocks: DataFrame, vocabulary_size: int, stride: int
) -> np.ndarray:
    """Rank tokens by ascending corpus frequency. Only each block's first half is counted, to avoid double counting."""
    occurrences = blocks.select(F.inline(F.arrays_zip("tokens", "places"))).filter(
        F.col("places") < stride
    )
    frequencies = np.zeros(vocabulary_size, np.int64)
    for token, count in occurrences.groupBy("tokens").count().collect():
        frequencies[token] = count
    return np.argsort(np.argsort(frequencies, kind="stable"))


class _IndexedTemplate(NamedTuple):
    """A template prepared for the join: its token ranks and the minimum overlap required for a match."""

    template: int
    label: str
    phrase: list[int] | None
    template_set: list[int]
    needed: int

    @classmethod
    def of(
        cls,
        index: int,
        template: Template,
        token_ids: np.ndarray,
        ranks: np.ndarray,
        percent: int,
    ) -> _IndexedTemplate:
        sorted_ranks = np.unique(ranks[token_ids]).tolist()
        phrase = token_ids.tolist() if template.key_phrase else None
        return cls(
            index,
            template.label,
            phrase,
            sorted_ranks,
            math.ceil(len(sorted_ranks) * percent / 100),
        )


def _containment_join(
    blocks: DataFrame,
    indexed_templates: Sequence[_IndexedTemplate],
    ranks: np.ndarray,
    stride: int,
) -> DataFrame:
    schema = "template int, label string, phrase array<int>, template_set array<int>, needed int"
    templates = literal_table(
        blocks.sparkSession, indexed_templates, schema
    ).withColumn("template_size", F.size("template_set"))
    template_prefix = F.posexplode(
        F.slice("template_set", 1, F.col("template_size") - F.col("needed") + 1)
    )
    prefix_index = templates.select(
        "template",
        "needed",
        "template_size",
        template_prefix.alias("template_position", "rank"),
    )
    global_min_overlap = min(template.needed for template in indexed_templates)

    rank_lookup = literal_array(ranks.tolist(), "int")
    block_sets = with_columns_no_pushdown(
        blocks,
        block_set=F.sort_array(
            F.transform(F.array_distinct("tokens"), lambda token: rank_lookup[token])
        ),
    )

    size = F.size("block_set")
    min_overlap = F.col("needed")
    block_prefix = F.slice(
        "block_set", 1, F.greatest(size - global_min_overlap + 1, F.lit(0))
    )
    prefixes = block_sets.select(
        "*", F.posexplode(block_prefix).alias("position", "rank")
    )
    length_filter = size >= min_overlap
    positional_filter = (
        F.least(
            size - F.col("position"),
            F.col("template_size") - F.col("template_position"),
        )
        >= min_overlap
    )
    candidates = prefixes.join(F.broadcast(prefix_index), "rank").filter(
        length_filter & positional_filter
    )

    # A pair can join on several tokens. Keeping only its first common token deduplicates without a shuffle.
    overlap = F.array_intersect("block_set", "template_set")
    is_match = (F.array_min(overlap) == F.col("rank")) & (
        F.size(overlap) >= min_overlap
    )
    matches = candidates.join(
        F.broadcast(templates.drop("needed", "template_size")), "template"
    ).filter(is_match)
    containment = (F.size(overlap) / F.col("template_size")).alias("containment")
    return matches.select(
        "row",
        "doc_id",
        "start",
        "template",
        "label",
        containment,
        _phrase_starts(stride),
    )


def _phrase_starts(stride: int) -> Column:
    length = F.coalesce(F.array_size("phrase"), F.lit(0))

    def is_phrase_start(position: Column, index: Column) -> Column:
        is_contiguous = F.get("places", index + length - 1) == position + length - 1
        return (
            (position < stride)
            & is_contiguous
            & (F.slice("tokens", index + 1, length) == F.col("phrase"))
        )

    return F.transform(
        F.filter("places", is_phrase_start), lambda position: F.col("start") + position
    ).alias("phrase_starts")
