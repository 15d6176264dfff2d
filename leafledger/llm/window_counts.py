"""Count the stories that contain each text window, aggregated across the cohorts of a host.

Most windows occur only once, so the first pass shuffles just a short fingerprint of each. Equal
windows have equal fingerprints, so a window whose fingerprint is unique to one cohort cannot occur
in another. The second pass counts the remaining windows by their full hashes. Both passes partition
by host and hash range, and each cohort receives results only for its own values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import from_arrow_schema

from leafledger.llm.arrays import mark_run_starts, list_array, lengths_to_row_indices

FINGERPRINTS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "cohort": pa.int64(),
        "hash_range": pa.int64(),
        "packed": pa.binary(),
    }
)
# A row with ``split_story`` set holds windows of that story only, which other rows may duplicate.
WINDOWS_SCHEMA = pa.schema(
    [
        *FINGERPRINTS_SCHEMA,
        ("split_story", pa.int64()),
        ("counts", pa.list_(pa.int32())),
    ]
)
_REPEATS_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "cohort": pa.int64(),
        "hashes": pa.list_(pa.int64()),
        "counts": pa.list_(pa.int64()),
    }
)
# Size of the fingerprint space per byte of a host, chosen for a collision rate of a few percent.
_FINGERPRINTS_PER_BYTE = 4


class HostRanges(NamedTuple):
    """Range partitioning of window hashes, one row per range, shared by all cohorts of a host."""

    n_bytes: int
    n_ranges: int

    @property
    def n_fingerprints(self) -> int:
        return _FINGERPRINTS_PER_BYTE * self.n_bytes + 1

    def fingerprint_rows(self, hashes: np.ndarray) -> Iterator[dict]:
        fingerprints = np.sort(hashes % self.n_fingerprints)
        fingerprints = fingerprints[mark_run_starts(fingerprints)]
        for range_id, range_slice in self._cut(fingerprints, self.n_fingerprints):
            yield {
                "hash_range": range_id,
                "packed": _delta_encode(fingerprints[range_slice]),
            }

    def has_fingerprint(
        self, hashes: np.ndarray, fingerprints: np.ndarray
    ) -> np.ndarray:
        is_match = pc.is_in(hashes % self.n_fingerprints, pa.array(fingerprints))
        return is_match.to_numpy(zero_copy_only=False)

    def window_rows(self, hashes: np.ndarray, counts: np.ndarray) -> Iterator[dict]:
        hashes, first_indices = np.unique(hashes, return_index=True)
        counts = counts[first_indices].astype(np.int32)
        for range_id, range_slice in self._cut(hashes >> 32, 1 << 32):
            yield {
                "hash_range": range_id,
                "packed": _delta_encode(hashes[range_slice]),
                "counts": counts[range_slice],
            }

    def _cut(
        self, sorted_values: np.ndarray, upper_bound: int
    ) -> Iterator[tuple[int, slice]]:
        range_ids = sorted_values // (upper_bound // self.n_ranges + 1)
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(range_ids)), len(range_ids)]
        ):
            yield int(range_ids[start]), slice(start, end)


def find_shared_fingerprints(fingerprints: DataFrame, n_tasks: int) -> DataFrame:
    """Filter each row to the fingerprints that also occur in another row of the same host."""
    return _group_by_hash_range(fingerprints, n_tasks).applyInArrow(
        _filter_shared_fingerprints, fingerprints.schema
    )


def aggregate_window_counts(windows: DataFrame, n_tasks: int) -> DataFrame:
    """Return the repeated ``hashes`` and their ``counts`` for each ``host`` and ``cohort``."""
    return _group_by_hash_range(windows, n_tasks).applyInArrow(
        _sum_window_counts, from_arrow_schema(_REPEATS_SCHEMA)
    )


def lookup_host_counts(hashes: np.ndarray, repeats: pa.Table) -> np.ndarray:
    """Look up hash counts in a cohort's rows from `aggregate_window_counts`, defaulting to 1."""
    indices = pc.index_in(hashes.view(np.int64), pc.list_flatten(repeats["hashes"]))
    return (
        pc.list_flatten(repeats["counts"])
        .combine_chunks()
        .take(indices)
        .fill_null(1)
        .to_numpy()
    )


def unpacked(listed: pa.Table) -> np.ndarray:
    """Decode and concatenate the fingerprints or hashes of all rows."""
    return np.concatenate(
        [np.zeros(0, np.uint64), *map(_delta_decode, listed["packed"].to_pylist())]
    )


def _group_by_hash_range(listed: DataFrame, n_tasks: int) -> GroupedData:
    return listed.repartition(n_tasks, "host", "hash_range").groupBy(
        "host", "hash_range"
    )


def _value_row_indices(listed: pa.Table) -> np.ndarray:
    return lengths_to_row_indices(pc.binary_length(listed["packed"]).to_numpy() // 8)


def _filter_shared_fingerprints(listed: pa.Table) -> pa.Table:
    fingerprints = unpacked(listed)
    is_shared = pd.Index(fingerprints).duplicated(keep=False)
    matched_rows, starts = np.unique(
        _value_row_indices(listed)[is_shared], return_index=True
    )
    packed = [
        _delta_encode(chunk) for chunk in np.split(fingerprints[is_shared], starts)[1:]
    ]
    key_columns = listed.drop_columns("packed").take(matched_rows).columns
    return pa.Table.from_arrays(
        [*key_columns, pa.array(packed, pa.binary())], schema=FINGERPRINTS_SCHEMA
    )


def _sum_window_counts(listed: pa.Table) -> pa.Table:
    hashes = unpacked(listed)
    row_indices = _value_row_indices(listed)
    counts = pc.list_flatten(listed["counts"]).to_numpy().copy()
    split_indices = np.flatnonzero(
        listed["split_story"].is_valid().to_numpy()[row_indices]
    )
    story_ids = (
        listed["split_story"].fill_null(0).to_numpy()[row_indices[split_indices]]
    )
    counts[
        split_indices[
            pd.DataFrame(
                {"story": story_ids, "hash": hashes[split_indices]}
            ).duplicated()
        ]
    ] = 0

    window_ids, _ = pd.factorize(hashes)
    totals = np.bincount(window_ids, counts).astype(np.int64)[window_ids]
    repeated_indices = np.flatnonzero(totals > 1)
    matched_rows, starts = np.unique(row_indices[repeated_indices], return_index=True)
    offsets = np.append(starts, len(repeated_indices))
    list_columns = [
        list_array(values[repeated_indices], offsets)
        for values in (hashes.view(np.int64), totals)
    ]
    key_columns = listed.select(["host", "cohort"]).take(matched_rows).columns
    return pa.Table.from_arrays([*key_columns, *list_columns], schema=_REPEATS_SCHEMA)


def _delta_encode(hashes: np.ndarray) -> bytes:
    """Delta-encode sorted hashes, grouping the zero high bytes so Spark compresses them well."""
    deltas = hashes.astype("<u8")
    deltas[1:] -= hashes[:-1]
    return deltas.view(np.uint8).reshape(-1, 8).T.tobytes()


def _delta_decode(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view("<u8").cumsum()
