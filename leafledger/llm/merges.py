"""BPE merging: repeatedly merge the lowest-ranked adjacent pair, taking the leftmost on ties."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from leafledger.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    lengths_to_row_indices,
)

_NO_RANK = 2**31 - 1
# The vectorized path needs one iteration per merge, so longer pieces are merged with a heap.
_SHORT_BYTES = 128


class PairMerger:
    """Applies BPE merges to byte strings.

    ``byte_ids`` maps each byte to its token id, ``ranks`` maps each pair of token ids to its merge
    rank, and ``made`` maps each rank to the id of the merged token.
    """

    def __init__(
        self,
        byte_ids: Sequence[int],
        ranks: Mapping[tuple[int, int], int],
        made: Sequence[int],
    ):
        self._byte_ids = np.array(byte_ids, np.int64)
        self._made = np.array(made, np.int64)
        self._width = max([*byte_ids, *made]) + 1
        self._rank_of = {
            left * self._width + right: rank for (left, right), rank in ranks.items()
        }
        self._pairs = pd.Index(list(self._rank_of), np.int64)
        self._ranks = np.array([*self._rank_of.values(), _NO_RANK], np.int64)

    def merge(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty byte strings and return the flattened token ids and their offsets."""
        data, offsets = flatten_bytes(pieces)
        symbols = self._byte_ids[np.frombuffer(data, np.uint8)]
        lengths = np.diff(offsets)
        piece_indices = lengths_to_row_indices(lengths)
        is_short = lengths <= _SHORT_BYTES
        short_mask = is_short[piece_indices]
        results = [(symbols[:0], piece_indices[:0])]
        results += self._merge_side_by_side(
            symbols[short_mask], piece_indices[short_mask], lengths[is_short]
        )
        for piece_idx in np.flatnonzero(~is_short):
            ids = self._merge_with_heap(
                symbols[offsets[piece_idx] : offsets[piece_idx + 1]].tolist()
            )
            results.append((np.array(ids), np.full(len(ids), piece_idx)))
        ids, piece_indices = map(np.concatenate, zip(*results, strict=True))
        ids = ids[np.argsort(piece_indices, kind="stable")].astype(np.int32)
        return ids, lengths_to_offsets(
            np.bincount(piece_indices, minlength=len(pieces))
        )

    def _merge_side_by_side(
        self, symbols: np.ndarray, piece_indices: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply one merge to every piece per vectorized iteration, yielding fully merged pieces."""
        while len(symbols):
            offsets = lengths_to_offsets(lengths)
            pair_keys = symbols * self._width + np.roll(symbols, -1)
            ranks = self._ranks[self._pairs.get_indexer(pair_keys)]
            ranks[offsets[1:] - 1] = _NO_RANK
            best = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ranks)), offsets[:-1]
            )
            has_merge = best >> 32 != _NO_RANK
            is_active = np.repeat(has_merge, lengths)
            yield symbols[~is_active], piece_indices[~is_active]

            positions = best[has_merge] & 0xFFFFFFFF
            symbols[positions] = self._made[ranks[positions]]
            is_active[positions + 1] = False
            symbols = symbols[is_active]
            piece_indices = piece_indices[is_active]
            lengths = lengths[has_merge] - 1

    def _merge_with_heap(self, symbols: list[int | None]) -> list[int]:
        """Merge one piece using a heap and a linked list. None marks removed symbols and both ends."""
        symbols.append(None)
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))

        def get_pair_rank(pos: int) -> int | None:
            if symbols[pos] is None or symbols[next_pos[pos]] is None:
                return None
            return self._rank_of.get(
                symbols[pos] * self._width + symbols[next_pos[pos]]
            )

        def push_pair(pos: int) -> None:
            if (rank := get_pair_rank(pos)) is not None:
                heapq.heappush(heap, rank << 32 | pos)

        heap: list[int] = []
        for pos in range(len(symbols)):
            push_pair(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_pair_rank(pos) == rank:
                removed_pos = next_pos[pos]
                symbols[pos], symbols[removed_pos] = int(self._made[rank]), None
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                push_pair(prev_pos[pos])
                push_pair(pos)
        return [symbol for symbol in symbols if symbol is not None]
