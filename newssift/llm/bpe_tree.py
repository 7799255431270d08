"""Task-local byte-level BPE, implemented as a tree reduction vectorized across words.

Encodings form a monoid: adjacent encodings are combined by re-encoding a window around their boundary. A token sequence
is the encoding of its bytes if and only if each adjacent pair is the encoding of its own bytes (Berglund and van der
Merwe, "Formalizing BPE tokenization", 2023). Once re-encoding leaves the window's first and last tokens unchanged,
every pair outside it is therefore valid and the join is complete. A word is encoded bottom-up by joining the encodings
of its halves, which takes near-linear time even for multi-megabyte words.

Encodings are stored in an array parallel to the bytes, with each token's id at its first byte and -1 at the rest.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from newssift.llm.words import (
    to_list_array,
    chunk_ranges,
    lengths_to_offsets,
    segment_positions,
    flatten_bytes,
)

_LEAF_BYTES = 4
# The reduction's working arrays use about 100x the memory of its input.
_BATCH_BYTES = 512 << 10
# For windows up to this many bytes, scanning for the lowest-ranked pair is faster than maintaining a heap.
_SHORT_WINDOW = 128
_DECODE_FAN_IN = 256
_INSIDE = -1
_NO_MERGE = 2**31 - 1


class MergeTree:
    """A BPE encoder and decoder whose token ids are ranks. Lower ranks merge first, and ties go left to right."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        token_by_rank = {rank: token for token, rank in ranks.items()}
        # Both lookup tables end with a sentinel for unknown keys, selected by index -1.
        self._tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 2)), pa.binary()
        )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged_ids = np.array([*merges.values(), _NO_MERGE])

    def encode(self, pieces: pa.Array) -> np.ndarray:
        """Encode pieces independently into one array parallel to their bytes. An in-vocabulary piece is one token."""
        batch_ranges = chunk_ranges(pc.binary_length(pieces).to_numpy(), _BATCH_BYTES)
        return np.concatenate(
            [
                np.empty(0, np.int64),
                *(self._reduced(pieces[start:end]) for start, end in batch_ranges),
            ]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each id list to bytes (null if invalid) by concatenating sibling nodes one tree level at a time."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        nodes = self._tokens.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        node_counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        while (node_counts != 1).any():
            parent_counts = np.maximum(-(-node_counts // _DECODE_FAN_IN), 1)
            child_offsets = (
                np.repeat(lengths_to_offsets(node_counts)[:-1], parent_counts)
                + segment_positions(parent_counts) * _DECODE_FAN_IN
            )
            nodes = pc.binary_join(
                to_list_array(nodes, np.append(child_offsets, len(nodes))), b""
            )
            node_counts = parent_counts
        return pc.if_else(ids.is_valid(), nodes, None)

    def _reduced(self, pieces: pa.Array) -> np.ndarray:
        data, offsets = flatten_bytes(pieces)
        lengths = np.diff(offsets)
        leaf_counts = -(-lengths // _LEAF_BYTES)
        offsets_in_piece = segment_positions(leaf_counts) * _LEAF_BYTES
        piece_ends = np.repeat(offsets[1:], leaf_counts)
        leaf_starts = np.repeat(offsets[:-1], leaf_counts) + offsets_in_piece
        ids = self._from_scratch(data, np.append(leaf_starts, len(data)))

        half_width = _LEAF_BYTES
        while (
            starts_right_half := offsets_in_piece % (2 * half_width) == half_width
        ).any():
            boundaries = leaf_starts[starts_right_half]
            self._join(
                data,
                ids,
                boundaries - half_width,
                boundaries,
                np.minimum(boundaries + half_width, piece_ends[starts_right_half]),
            )
            half_width *= 2

        whole_piece_ids = (
            pc.index_in(pieces.cast(pa.binary()), self._tokens)
            .fill_null(_INSIDE)
            .to_numpy()
        )
        is_token = whole_piece_ids != _INSIDE
        ids[np.repeat(is_token, lengths)] = _INSIDE
        ids[offsets[:-1][is_token]] = whole_piece_ids[is_token]
        return ids

    def _join(
        self,
        data: np.ndarray,
        ids: np.ndarray,
        starts: np.ndarray,
        boundaries: np.ndarray,
        ends: np.ndarray,
    ) -> None:
        """Join adjacent encodings in place, doubling each window until re-encoding preserves its outer tokens."""
        token_starts = np.append(np.flatnonzero(ids != _INSIDE), len(ids))
        start, boundary, end = (
            np.searchsorted(token_starts, positions)
            for positions in (starts, boundaries, ends)
        )
        radius = 1
        while len(boundary):
            window_start = np.maximum(boundary - radius, start)
            window_end = np.minimum(boundary + radius, end)
            lengths = token_starts[window_end] - token_starts[window_start]
            positions, offsets = np.repeat(
                token_starts[window_start], lengths
            ) + segment_positions(lengths), lengths_to_offsets(lengths)
            reencoded = self._from_scratch(data[positions], offsets)

            unchanged = reencoded == ids[positions]
            last_token_offsets = (
                offsets[:-1] + token_starts[window_end - 1] - token_starts[window_start]
            )
            stable = (unchanged[offsets[:-1]] | (window_start == start)) & (
                unchanged[last_token_offsets] | (window_end == end)
            )
            update_mask = np.repeat(stable, lengths)
            ids[positions[update_mask]] = reencoded[update_mask]
            start = start[~stable]
            boundary = boundary[~stable]
            end = end[~stable]
            radius = 2 * radius

    def _from_scratch(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Encode windows from raw bytes. Each pass merges the lowest-ranked pair, if any, in every window."""
        ids = self._byte_ids[data]
        widths = np.diff(offsets)
        is_long = widths > _SHORT_WINDOW
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            self._merge_long(data[start:end].tobytes(), ids[start:end])

        positions = np.flatnonzero(np.repeat(~is_long, widths))
        widths = widths[~is_long]
        while len(positions):
            tokens = ids[positions]
            bounds = lengths_to_offsets(widths)
            ranks = self._merged_ids[
                self._pairs.get_indexer(tokens << 32 | np.roll(tokens, -1))
            ]
            ranks[bounds[1:] - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), bounds[:-1]
            )
            has_merge = best_pairs >> 32 != _NO_MERGE
            merge_indices = best_pairs[has_merge] & 0xFFFFFFFF
            ids[positions[merge_indices]], ids[positions[merge_indices + 1]] = (
                ranks[merge_indices],
                _INSIDE,
            )

            is_active = has_merge & (widths > 2)
            keep_mask = np.repeat(is_active, widths)
            keep_mask[merge_indices + 1] = False
            positions = positions[keep_mask]
            widths = widths[is_active] - 1
        return ids

    def _merge_long(self, data: bytes, ids: np.ndarray) -> None:
        end_by_start = {i: i + 1 for i in range(len(data))}
        start_by_end = {i + 1: i for i in range(len(data))}
        heap = []

        def push_candidate(boundary: int) -> None:
            if 0 < boundary < len(data):
                start = start_by_end[boundary]
                end = end_by_start[boundary]
                if (rank := self._ranks.get(data[start:end])) is not None:
                    heapq.heappush(heap, (rank, start, boundary, end))

        for boundary in range(len(data)):
            push_candidate(boundary)
        while heap:
            rank, start, boundary, end = heapq.heappop(heap)
            if (start_by_end.get(boundary), end_by_start.get(boundary)) == (start, end):
                del start_by_end[boundary], end_by_start[boundary]
                start_by_end[end], end_by_start[start], ids[start], ids[boundary] = (
                    start,
                    end,
                    rank,
                    _INSIDE,
                )
                push_candidate(start)
                push_candidate(end)
