"""Suffix array construction and repeated-substring detection over sequences of token ids."""

from __future__ import annotations

import numpy as np

from leafledger.llm.arrays import mark_run_starts


def build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied
    (Larsson and Sadakane, 2007).
    """
    n = len(tokens)
    suffix_array = np.arange(n)
    ranks = np.zeros(n + 1, np.int64)
    tied, keys, depth = np.arange(n), tokens, 1
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied][key_order]
        is_group_start = mark_run_starts(keys[key_order])
        ranks[suffix_array[tied]] = 1 + np.maximum.accumulate(
            np.where(is_group_start, tied, 0)
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        starts = suffix_array[tied]
        keys = ranks[starts] * (n + 1) + ranks[np.minimum(starts + depth, n)]
        depth *= 2
    return suffix_array


def count_owners(
    tokens: np.ndarray, lengths: np.ndarray, owners: np.ndarray
) -> np.ndarray:
    """For each position ``i``, count the distinct owners of ``tokens[i : i + lengths[i]]``.

    Suffixes that start with the same substring are adjacent in the suffix array. The last token
    must be a unique sentinel, and equal substrings must be given equal lengths.
    """
    suffix_array = build_suffix_array(tokens)
    required_lengths = lengths[suffix_array]
    active = np.arange(1, len(suffix_array))
    matches_previous = np.zeros(len(suffix_array), bool)
    for depth in range(int(lengths.max(initial=0))):
        active = active[
            tokens[suffix_array[active] + depth]
            == tokens[suffix_array[active - 1] + depth]
        ]
        is_full_match = required_lengths[active] == depth + 1
        matches_previous[active[is_full_match]] = True
        active = active[~is_full_match]

    interval_ids = np.cumsum(~matches_previous)
    is_repeated = matches_previous | np.roll(matches_previous, -1)
    owner_interval_ids = (
        np.unique(interval_ids[is_repeated] << 32 | owners[suffix_array[is_repeated]])
        >> 32
    )
    counts = np.ones(len(suffix_array), np.int64)
    counts[suffix_array[is_repeated]] = np.bincount(owner_interval_ids)[
        interval_ids[is_repeated]
    ]
    return counts


def mark_covered_positions(is_start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by substrings that begin where ``is_start`` is true."""
    positions = np.arange(len(is_start))
    return np.maximum.accumulate(np.where(is_start, positions + lengths, 0)) > positions
