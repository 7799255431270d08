"""Tokenize Arrow batches of texts within a task, without creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from newssift.llm.columns import text_or_empty

_ASCII = bytes(range(128))

WHITESPACE = string.whitespace.encode()
ASCII_NON_LETTERS = _ASCII.translate(None, string.ascii_letters.encode())
ASCII_NON_ALPHANUMERICS = ASCII_NON_LETTERS.translate(None, string.digits.encode())

CHUNK_BYTES = 2 << 20


def text_bytes() -> Column:
    """Return the ``text`` column in the format tasks expect: binary, with nulls replaced by empty values."""
    return text_or_empty().cast("binary").alias("text")


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` ranges of consecutive items totaling about ``target_size``. Items are never split."""
    chunk_ids = (np.cumsum(sizes) - sizes) // target_size
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return zip(bounds, bounds[1:])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices holding about ``target_bytes`` of ``text``, to bound a task's working memory."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), target_bytes
        ):
            yield batch[start:end]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its segment."""
    return np.arange(lengths.sum()) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    totals = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    non_empty = np.diff(offsets) > 0
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    return totals


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values, and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order. Text ``i`` spans ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.BinaryArray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
        """Lowercase ASCII letters and split on the given ASCII separators. Texts must not be null."""
        data, text_offsets = flatten_bytes(texts)
        lowered = data.tobytes().lower()
        is_word_byte = bytes(byte not in separators for byte in range(256))
        in_word = np.frombuffer(b"\0" + lowered.translate(is_word_byte) + b"\0", bool)
        boundary = in_word[1:] != in_word[:-1]
        boundary[text_offsets] = True
        starts = np.flatnonzero(boundary & in_word[1:])
        ends = np.flatnonzero(boundary & in_word[:-1])
        buffers = [
            lengths_to_offsets(ends - starts).astype(np.int32),
            lowered.translate(None, separators),
        ]
        values = pa.Array.from_buffers(
            pa.binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        )
        return cls(values, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def ids_in(self, vocabulary: pa.BinaryArray) -> np.ndarray:
        """Return the vocabulary index of each word, or -1 for out-of-vocabulary words."""
        return pc.index_in(self.values, vocabulary).fill_null(-1).to_numpy()
