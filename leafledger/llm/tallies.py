"""Exact aggregation of weights over far more distinct strings than Spark could shuffle as rows.

Each task pre-aggregates its strings, hash-partitions them into buckets, and emits one compressed
row per bucket. Fan-out is capped so that rows stay large. With more buckets than the cap, the
shuffle takes several hops, each of which determines one digit of the bucket id and re-aggregates.
A hot key adds only one entry per sender to its bucket.
"""

from __future__ import annotations

import math
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leafledger.llm.arrays import deflate, mark_run_starts, inflate, list_array
from leafledger.runtime import MAX_TASKS

# Strings are aggregated per ``scope``, and must not contain a newline.
PACKED_SCHEMA = pa.schema(
    {
        "scope": pa.string(),
        "bucket": pa.int64(),
        "strings": pa.binary(),
        "weights": pa.binary(),
    }
)
_TOTALS_SCHEMA = pa.schema(
    {"scope": pa.string(), "string": pa.string(), "total": pa.int64()}
)
_MAX_FAN_OUT = 8_192


class WeightedStrings(NamedTuple):
    """Distinct binary ``strings`` and their ``weights``."""

    strings: pa.Array
    weights: np.ndarray

    @classmethod
    def of(cls, strings: pa.Array, weights: np.ndarray) -> WeightedStrings:
        encoded = strings.dictionary_encode()
        sums = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(sums, encoded.indices.to_numpy(), weights)
        return cls(encoded.dictionary, sums)

    @classmethod
    def unpacked(cls, rows: pa.Table) -> WeightedStrings:
        strings, weights = (
            map(inflate, rows[name].to_pylist()) for name in cls._fields
        )
        strings = pc.split_pattern(pa.array(strings, pa.binary()), "\n").flatten()
        return cls.of(strings, np.frombuffer(b"".join(weights), "<i8"))


class ShuffleRoute(NamedTuple):
    """A plan for a multi-hop shuffle into ``fan_out ** n_hops`` buckets."""

    fan_out: int
    n_hops: int

    @classmethod
    def to(cls, n_buckets: int, max_fan_out: float = math.inf) -> ShuffleRoute:
        n_hops = max(1, math.ceil(math.log(n_buckets, min(max_fan_out, _MAX_FAN_OUT))))
        return cls(math.ceil(n_buckets ** (1 / n_hops)), n_hops)

    @property
    def n_buckets(self) -> int:
        return self.fan_out**self.n_hops

    def first_receiver(self, sender_id: int) -> int:
        """Return the first of the consecutive buckets that a sender writes to."""
        return sender_id * self.fan_out % self.n_buckets

    def pack(
        self, scope: str, partial_sums: WeightedStrings, sender_id: int, hop: int = 0
    ) -> pa.RecordBatch:
        """Hash-partition partial sums into buckets. A retried task must reuse its ``sender_id``."""
        keys = partial_sums.strings.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, keys, repeat(hop)), np.uint64
        )
        digits = (hashes % self.fan_out).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        digits = digits[order]
        weights = partial_sums.weights[order].astype("<i8")
        starts = np.flatnonzero(mark_run_starts(digits))
        offsets = np.append(starts, len(order))
        joined_strings = pc.binary_join(
            list_array(partial_sums.strings.take(order), offsets), b"\n"
        )
        columns = [
            [scope] * len(starts),
            self.first_receiver(sender_id) + digits[starts].astype(np.int64),
            [deflate(strings) for strings in joined_strings.to_pylist()],
            [
                deflate(weights[start:stop].tobytes())
                for start, stop in pairwise(offsets)
            ],
        ]
        return pa.record_batch(columns, schema=PACKED_SCHEMA)

    def totals(self, packed: DataFrame, min_total: int) -> DataFrame:
        """Return each ``scope`` and ``string`` whose ``total`` weight is at least ``min_total``."""
        for hop in range(1, self.n_hops):
            packed = self._forward(packed, hop)
        return self._by_bucket(packed).applyInArrow(
            lambda rows: _filter_frequent(rows, min_total),
            from_arrow_schema(_TOTALS_SCHEMA),
        )

    def _forward(self, packed: DataFrame, hop: int) -> DataFrame:
        def repack(rows: pa.Table) -> pa.Table:
            scope, bucket = (rows[name][0].as_py() for name in ("scope", "bucket"))
            return pa.table(
                self.pack(scope, WeightedStrings.unpacked(rows), bucket, hop)
            )

        return self._by_bucket(packed).applyInArrow(repack, packed.schema)

    def _by_bucket(self, packed: DataFrame) -> GroupedData:
        n_tasks = min(MAX_TASKS, self.n_buckets)
        packed = packed.withColumn("task", F.expr(f"int(bucket % {n_tasks})"))
        return packed.repartitionById(n_tasks, "task").groupBy(
            "task", "bucket", "scope"
        )


def _filter_frequent(rows: pa.Table, min_total: int) -> pa.Table:
    strings, weights = WeightedStrings.unpacked(rows)
    frequent_indices = np.flatnonzero(weights >= min_total)
    scopes = pa.repeat(rows["scope"][0], len(frequent_indices))
    return pa.table(
        [
            scopes,
            strings.take(frequent_indices).cast(pa.string()),
            weights[frequent_indices],
        ],
        schema=_TOTALS_SCHEMA,
    )
