"""Byte-level BPE encoding and decoding for DataFrames.

Documents are processed independently, so neither operation needs a shuffle. Within a task, each distinct word is
pre-tokenized and encoded once, using the tree reduction in :mod:`newssift.llm.bpe_tree`.
"""

from __future__ import annotations

import base64
import itertools
import os
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift.llm.bpe_tree import MergeTree
from newssift.llm.columns import text_or_empty
from newssift.llm.words import to_list_array, chunk_ranges, flatten_bytes
from newssift.sources.paths import SharedPath

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Pre-tokenization pattern. Contractions, words, numbers, punctuation and whitespace are encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or digits after Unicode 16. Pre-tokenization treats them as unassigned so that token
# ids are stable across versions of the regex package.
_NEWER_THAN_UNICODE_16 = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_THAN_UNICODE_16
)
# The first check is much cheaper and rules out the Latin, Greek and Cyrillic scripts.
_NEWER_UNICODE_PATTERN = re.compile(rf"[^\x00-{chr(0x52F)}](?<=[{_NEWER_RANGES}])")
_PRETOKENIZER = regex.compile(SPLIT_PATTERN)
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")

_ENCODE_CHUNK_BYTES = 4 << 20
_DECODE_CHUNK_TOKENS = 1 << 20


class ByteBpe:
    """A BPE tokenizer with a broadcast vocabulary. Its methods add or replace columns and preserve all rows."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = spark.sparkContext.broadcast(dict(ranks))

    @classmethod
    def from_file(cls, spark: SparkSession, path: str | None = None) -> ByteBpe:
        """Load a file with one Base64 token and its rank per line. Defaults to the rank file in ``TOKENIZER_DIR``."""
        path = (
            path
            or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_RANK_FILE}"
        )
        lines = map(
            str.split, SharedPath.of(spark, path).read_text().strip().splitlines()
        )
        return cls(spark, {base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, docs: DataFrame, *, decode_again: bool = False) -> DataFrame:
        """Add ``token_ids`` for the full ``text`` and, if ``decode_again`` is set, the round-tripped ``decoded`` bytes.

        No special tokens are used. Null or empty text produces no ids, and invalid UTF-8 is replaced with U+FFFD.
        """
        broadcast_ranks = self._ranks
        output_types = {
            "token_ids": "array<int>",
            **({"decoded": "binary"} if decode_again else {}),
        }

        @F.arrow_udf(", ".join(map(" ".join, output_types.items())))
        def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tree = MergeTree(broadcast_ranks.value)
            for texts in batches:
                for start, end in chunk_ranges(
                    pc.binary_length(texts).to_numpy(), _ENCODE_CHUNK_BYTES
                ):
                    ids = encode_texts(tree, texts[start:end])
                    columns = [ids, tree.decode(ids)] if decode_again else [ids]
                    yield pa.StructArray.from_arrays(columns, list(output_types))

        encoded = encode_batches(F.make_valid_utf8(text_or_empty()))
        return docs.withColumns({name: encoded[name] for name in output_types})

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a binary ``decoded`` column, null if the ids are null or include an unknown id."""
        broadcast_ranks = self._ranks

        @F.arrow_udf("binary")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tree = MergeTree(broadcast_ranks.value)
            for ids in batches:
                for start, end in chunk_ranges(
                    pc.list_value_length(ids).fill_null(0).to_numpy(),
                    _DECODE_CHUNK_TOKENS,
                ):
                    yield tree.decode(ids[start:end])

        return encoded_df.withColumn("decoded", decode_ids("token_ids"))


def encode_texts(tree: MergeTree, texts: pa.Array) -> pa.ListArray:
    """Return the token ids for each text. Texts must be non-null, valid UTF-8.

    The split pattern always splits before a space followed by non-whitespace, regardless of context. Texts are
    therefore segmented at those positions, and only the distinct segments are concatenated and encoded.
    """
    data, text_offsets = flatten_bytes(texts)
    is_boundary = _word_start_mask(data)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = _split_at_offsets(data, boundaries).dictionary_encode()

    distinct_data, offsets = flatten_bytes(segments.dictionary)
    # A segment from the start of a text must not merge with the preceding segment.
    can_concat = _word_start_mask(distinct_data)[offsets] & (
        np.diff(offsets, append=0) > 1
    )
    runs = _split_at_offsets(distinct_data, np.append(0, offsets[~can_concat]))
    ids = tree.encode(
        pa.array(
            itertools.chain.from_iterable(map(_pieces, runs.to_pylist())), pa.string()
        )
    )

    token_starts = np.flatnonzero(ids >= 0)
    ids_by_segment = to_list_array(
        ids[token_starts].astype(np.int32), np.searchsorted(token_starts, offsets)
    ).take(segments.indices)
    return to_list_array(
        ids_by_segment.values,
        ids_by_segment.offsets.to_numpy()[np.searchsorted(boundaries, text_offsets)],
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces that are definitely followed by non-whitespace."""
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[spaces] = ~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)
    return is_word_start


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _pieces(text: str) -> list[str]:
    if not _NEWER_UNICODE_PATTERN.search(text):
        return _PRETOKENIZER.findall(text)
    return [
        text[slice(*match.span())]
        for match in _PRETOKENIZER.finditer(
            _NEWER_UNICODE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
        )
    ]
