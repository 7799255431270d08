"""Task-local near-duplicate detection: shingling, min-max signatures and exact Jaccard matching within a block."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from newssift.llm.words import (
    TokenizedTexts,
    chunk_ranges,
    lengths_to_offsets,
    segment_sum,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of shingles permuted at a time, sized to fit in the CPU cache.
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of several texts as 64-bit hashes. Set ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> ShingleSets:
        """Shingle each text. Texts shorter than ``shingle_size`` words yield one shingle, or none if they have no words."""
        words = TokenizedTexts.split(texts)
        encoded = words.values.dictionary_encode()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
        )

        # Zero-pad each text so that short texts fill a shingle and no shingle crosses a text boundary.
        padding = shingle_size - 1
        padded = np.insert(
            hashes[encoded.indices.to_numpy()], np.repeat(words.offsets[1:], padding), 0
        )
        shingles = np.zeros(max(len(padded) - padding, 0), np.uint64)
        for i in range(shingle_size):
            shingles *= _HASH_MULTIPLIER
            shingles += padded[i : i + len(shingles)]
        shingles = _mix_bits(shingles)

        starts = words.offsets[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(words.counts - padding, words.counts > 0)
        sets = [
            _sorted_unique(shingles[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return cls(np.concatenate(sets), lengths_to_offsets(list(map(len, sets))))

    @classmethod
    def concatenated(cls, parts: list[ShingleSets]) -> ShingleSets:
        """Concatenate the sets of all parts, preserving order."""
        sizes = np.concatenate([part.sizes for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(sizes)
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def only(self, mask: np.ndarray) -> ShingleSets:
        """Return the sets selected by the boolean ``mask``."""
        return ShingleSets(
            self.values[np.repeat(mask, self.sizes)],
            lengths_to_offsets(self.sizes[mask]),
        )


@dataclass(frozen=True)
class MinMaxHash:
    """A MinHash variant that keeps both the minimum and the maximum under each permutation.

    Each collides between two sets with probability equal to their Jaccard similarity, so a signature needs half as many
    permutations. The two are sampled without replacement, which lowers the variance (Ji, Li, Yan, Tian and Zhang,
    "Min-max hash for Jaccard similarity", 2013). Minima and maxima form separate LSH bands, so the rows of a band are
    independent. With the defaults, the false negative rate at similarity 0.8 is about one in two million.
    """

    permutations: int = 144
    band_rows: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if self.permutations % self.band_rows:
            raise ValueError("the permutations must fill whole bands")

    @property
    def bands(self) -> int:
        """The number of bands per signature."""
        return 2 * self.permutations // self.band_rows

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no band (a false negative)."""
        return (1 - similarity**self.band_rows) ** self.bands

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one signature row per set: all minima followed by all maxima. Sets must be non-empty."""
        rng = np.random.default_rng(self.seed)
        masks, multipliers = rng.integers(
            1 << 32, size=(2, self.permutations), dtype=np.uint32
        )
        extrema = np.empty((2, self.permutations, len(sets.sizes)), np.uint32)
        for chunk_start, chunk_end in chunk_ranges(sets.sizes, _SHINGLE_BATCH_SIZE):
            values = sets.values[
                sets.offsets[chunk_start] : sets.offsets[chunk_end]
            ].astype(np.uint32)
            starts = sets.offsets[chunk_start:chunk_end] - sets.offsets[chunk_start]
            permuted = np.empty_like(values)
            for i, (mask, multiplier) in enumerate(zip(masks, multipliers | 1)):
                np.multiply(
                    np.bitwise_xor(values, mask, out=permuted), multiplier, out=permuted
                )
                extrema[0, i, chunk_start:chunk_end] = np.minimum.reduceat(
                    permuted, starts
                )
                extrema[1, i, chunk_start:chunk_end] = np.maximum.reduceat(
                    permuted, starts
                )
        return extrema.reshape(2 * self.permutations, -1).T

    def band_keys(self, sets: ShingleSets) -> np.ndarray:
        """Return one row per set, with a 64-bit key for each band of its signature."""
        rows = self.signatures(sets).reshape(-1, self.bands, self.band_rows)
        keys = _mix_bits(np.arange(1, self.bands + 1, dtype=np.uint64))
        for i in range(self.band_rows):
            keys = _mix_bits(keys + rows[:, :, i])
        return keys.view(np.int64)


def find_similar_groups(
    sets: ShingleSets, threshold_percent: int
) -> Iterator[list[int]]:
    """Yield connected components of two or more sets, linked by Jaccard similarity of at least ``threshold_percent``.

    Intersections are computed exactly on the full sets. Each set is compared only with unassigned sets, so a block of
    duplicates takes a single pass. Sets with too many unshared shingles are pruned before any comparison.
    """
    sizes = sets.sizes
    _, shingle_ids, doc_frequencies = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = (doc_frequencies > 1)[shingle_ids]
    shared = ShingleSets(
        shingle_ids[is_shared],
        lengths_to_offsets(segment_sum(is_shared.astype(np.int32), sets.offsets)),
    )
    is_candidate = 100 * shared.sizes >= threshold_percent * (
        sizes + np.maximum(sizes.min() - shared.sizes, 0)
    )

    unassigned = np.flatnonzero(is_candidate)
    unassigned_sets = shared.only(is_candidate)
    in_probe = np.zeros(len(doc_frequencies), np.int32)
    while len(unassigned) > 1:
        group = [int(unassigned[0])]
        unassigned, unassigned_sets = unassigned[1:], unassigned_sets.only(
            unassigned != group[0]
        )
        for member in group:
            if not len(unassigned):
                break
            probe = shared.values[shared.offsets[member] : shared.offsets[member + 1]]
            in_probe[probe] = 1
            overlap = np.add.reduceat(
                in_probe[unassigned_sets.values],
                unassigned_sets.offsets[:-1],
                dtype=np.int64,
            )
            in_probe[probe] = 0
            is_match = 100 * overlap >= threshold_percent * (
                sizes[member] + sizes[unassigned] - overlap
            )
            if is_match.any():
                group.extend(unassigned[is_match].tolist())
                unassigned = unassigned[~is_match]
                unassigned_sets = unassigned_sets.only(~is_match)
        if len(group) > 1:
            yield group


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every output bit depends on all input bits."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))
