"""Count hashes across the corpus and return the totals to the blocks of rows that contain them.

Shuffling one row per hash would take many times the size of the text. Instead, a block sends each
counting bucket one packed list of its distinct hashes and receives their totals in the same order.
A hash present in every block costs its bucket one entry per sender. Fan-out per task is bounded, so
lists stay long at any scale: when there are more buckets than the fan-out allows, relays merge
their senders' requests, forward them, and route the responses back.

Hashes are truncated to a bucket number plus a fixed number of bits. Colliding hashes get the sum of
their counts, so a total is never an undercount and is the same for every block.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from leafledger.llm.arrays import (
    mark_run_starts,
    encode_varints,
    unique_with_inverse,
    decode_varints,
)
from leafledger.llm.tallies import ShuffleRoute
from leafledger.runtime import MAX_TASKS, shuffle_partitions

BLOCK_COLUMN = "block"

_REQUEST_SCHEMA = "receiver int, sender int, gaps binary, counts binary"
_RESPONSE_SCHEMA = "sender int, receiver int, counts binary"

# Returns a block's unsigned 64-bit hashes and their weights, or None if every weight is 1.
HashExtractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]


def create_hash_counter(
    spark: SparkSession, n_blocks: int, n_bits: int, ceiling: int = 2**32 - 1
) -> HashCounter:
    """Create a counter with one bucket per block."""
    n_tasks = min(
        n_blocks, max(shuffle_partitions(spark), min(MAX_TASKS, n_blocks // 8))
    )
    return HashCounter(ShuffleRoute.to(n_blocks), n_tasks, n_bits, ceiling)


class HashCounter(NamedTuple):
    """Counts hashes keyed by ``route`` bucket plus ``n_bits`` extra bits, capped at ``ceiling``."""

    route: ShuffleRoute
    n_tasks: int
    n_bits: int
    ceiling: int

    def deal(self, rows: DataFrame, partition_column: str = BLOCK_COLUMN) -> DataFrame:
        return rows.repartitionById(self.n_tasks, partition_column)

    def answers(
        self, blocks: GroupedData, extract_hashes: HashExtractor
    ) -> GroupedData:
        """Count the hashes of rows that are partitioned with `deal` and grouped by ``block``.

        Cogroup the blocks with the result, then call `totals` to decode each block's responses.
        """

        def build_requests(block: pa.Table) -> pa.Table:
            hashes, weights = extract_hashes(block)
            keys = self._keys(hashes)
            distinct, counts = np.unique(keys, return_counts=True)
            if weights is not None:
                is_repeated = weights > 1
                np.add.at(
                    counts,
                    np.searchsorted(distinct, keys[is_repeated]),
                    weights[is_repeated] - 1,
                )
            return self._questions(
                block[BLOCK_COLUMN][0].as_py(), distinct, counts, hop=0
            )

        return self._answers(
            blocks.applyInArrow(build_requests, _REQUEST_SCHEMA), hop=0
        )

    def totals(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the total for each hash that a block requested. ``hashes`` may be in any order."""
        return _collect_response_counts(responses)[
            unique_with_inverse(self._keys(hashes))[1]
        ]

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.route.n_buckets << self.n_bits)).view(np.int64)

    def _questions(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, hop: int
    ) -> pa.Table:
        """Split ascending keys into one delta-encoded request per leading digit, dropping that digit."""
        keys_per_receiver = (
            self.route.fan_out ** (self.route.n_hops - hop - 1) << self.n_bits
        )
        digits, remainders = np.divmod(keys, keys_per_receiver)
        starts = np.flatnonzero(mark_run_starts(digits))
        deltas = np.diff(remainders, prepend=0)
        offsets = np.append(starts, len(keys))
        deltas[starts] = remainders[starts]
        return pa.table(
            {
                "receiver": (self.route.first_receiver(sender) + digits[starts]).astype(
                    np.int32
                ),
                "sender": np.full(len(starts), sender, np.int32),
                "gaps": encode_varints(deltas, offsets),
                "counts": encode_varints(np.minimum(counts, self.ceiling), offsets),
            }
        )

    def _answers(self, requests: DataFrame, hop: int) -> GroupedData:
        def aggregate_counts(rows: pa.Table) -> pa.Table:
            batch = _RequestBatch.of(rows)
            return batch.reply(np.minimum(batch.counts(), self.ceiling))

        def forward_requests(rows: pa.Table) -> pa.Table:
            batch = _RequestBatch.of(rows)
            return self._questions(
                rows["receiver"][0].as_py(), batch.keys, batch.counts(), hop + 1
            )

        def relay_responses(rows: pa.Table, next_hop_rows: pa.Table) -> pa.Table:
            return _RequestBatch.of(rows).reply(_collect_response_counts(next_hop_rows))

        by_receiver = self.deal(requests, "receiver").groupBy("receiver")
        if hop + 1 == self.route.n_hops:
            responses = by_receiver.applyInArrow(aggregate_counts, _RESPONSE_SCHEMA)
        else:
            next_hop_responses = self._answers(
                by_receiver.applyInArrow(forward_requests, _REQUEST_SCHEMA), hop + 1
            )
            responses = by_receiver.cogroup(next_hop_responses).applyInArrow(
                relay_responses, _RESPONSE_SCHEMA
            )
        return self.deal(responses, "sender").groupBy("sender")


class _RequestBatch(NamedTuple):
    """Decoded requests for one receiver.

    The keys of row ``i`` in ``questions`` are ``keys[which[offsets[i]:offsets[i+1]]]``.
    """

    questions: pa.Table
    keys: np.ndarray
    which: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, requests: pa.Table) -> _RequestBatch:
        deltas, offsets = decode_varints(requests["gaps"].combine_chunks())
        keys, starts = np.cumsum(deltas), offsets[:-1]
        keys -= np.repeat(keys[starts] - deltas[starts], np.diff(offsets))
        return cls(requests, *unique_with_inverse(keys), offsets)

    def counts(self) -> np.ndarray:
        totals = np.zeros(len(self.keys), np.int64)
        np.add.at(
            totals,
            self.which,
            decode_varints(self.questions["counts"].combine_chunks())[0],
        )
        return totals

    def reply(self, totals: np.ndarray) -> pa.Table:
        encoded_totals = encode_varints(totals[self.which], self.offsets)
        return self.questions.select(["sender", "receiver"]).append_column(
            "counts", encoded_totals
        )


def _collect_response_counts(responses: pa.Table) -> np.ndarray:
    """Decode the counts returned to a sender, in the order of its keys."""
    return decode_varints(responses.sort_by("receiver")["counts"].combine_chunks())[0]
