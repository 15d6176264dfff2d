"""Word shingle sets, each sorted by ascending exact document frequency across the corpus.

Documents are hash-partitioned into blocks of bounded size, and a `HashCounter` returns the global
shingle counts to each block. Shingles that collide in the counter get the sum of their counts. This
can only add candidates, because all sets still follow the same global order.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.llm.arrays import (
    ASCII_SPACE,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    mix_hashes,
    split_words,
)
from leafledger.llm.hash_counts import BLOCK_COLUMN, HashCounter, create_hash_counter

_BLOCK_BYTES = 4 << 20
# Per-row overhead added to the text length when sizing blocks.
_ROW_BYTES = 32


def build_shingle_sets(
    texts: DataFrame, n_words: int, threshold: Fraction
) -> DataFrame:
    """Replace the binary ``text`` column with its shingle set, keeping ``doc_id`` and ``text_hash``.

    ``n_shingles`` is the set size. ``set_id``, a 128-bit digest, is null if so many shingles are
    unique to the row that no other row can reach the threshold. Otherwise, at least one row per set
    has ``shared``: the 64-bit hashes of the shingles that also occur in other rows, rarest first.
    That row's ``prefix_count`` is the document frequency of the last shingle in the set's prefix.
    """
    spark = texts.sparkSession
    total_bytes = texts.agg(F.expr(f"sum(length(text) + {_ROW_BYTES})")).first()[0] or 0
    n_blocks = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / _BLOCK_BYTES)
    )
    counter = create_hash_counter(spark, n_blocks, n_bits=32)
    shingler = _Shingler(n_words, threshold, counter)

    block_id = F.expr(f"pmod(hash(doc_id, text_hash), {n_blocks})")
    blocks = counter.deal(texts.withColumn(BLOCK_COLUMN, block_id)).groupBy(
        BLOCK_COLUMN
    )
    counts_by_block = counter.answers(
        blocks, lambda block: (shingler.sets(block)[0], None)
    )
    # Spark counts the function's parameters, and would mistake a method's self for a grouping key.
    return blocks.cogroup(counts_by_block).applyInArrow(
        lambda block, block_counts: shingler.order(block, block_counts),
        f"""doc_id {texts.schema["doc_id"].dataType.simpleString()}, text_hash bigint,
            n_shingles bigint, set_id binary, prefix_count bigint, shared array<bigint>""",
    )


def prefix_length(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return each set's prefix-filter length: any similar enough set must overlap that prefix."""
    return sizes + (-sizes * threshold.numerator // threshold.denominator) + 1


class _Shingler(NamedTuple):
    n_words: int
    threshold: Fraction
    counter: HashCounter

    def order(self, block: pa.Table, block_counts: pa.Table) -> pa.Table:
        """Recompute a block's shingle sets, and sort each set by global shingle count."""
        hashes, offsets = self.sets(block)
        counts = self.counter.totals(hashes, block_counts)
        sizes = np.diff(offsets)
        n_singletons = row_sums(counts == 1, offsets)
        prefix_lengths = prefix_length(sizes, self.threshold)

        set_ids, prefix_counts, shared = ([None] * len(block) for _ in range(3))
        seen_set_ids = set()
        for row in np.flatnonzero((sizes > 0) & (n_singletons < prefix_lengths)):
            row_slice = slice(offsets[row], offsets[row + 1])
            set_ids[row] = xxhash.xxh3_128_digest(hashes[row_slice].tobytes())
            if set_ids[row] not in seen_set_ids:
                seen_set_ids.add(set_ids[row])
                frequency_order = np.argsort(counts[row_slice], kind="stable")
                prefix_counts[row] = int(
                    counts[row_slice][frequency_order[prefix_lengths[row] - 1]]
                )
                shared[row] = hashes[row_slice][
                    frequency_order[n_singletons[row] :]
                ].view(np.int64)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "n_shingles": sizes,
                "set_id": pa.array(set_ids, pa.binary()),
                "prefix_count": pa.array(prefix_counts, pa.int64()),
                "shared": pa.array(shared, pa.list_(pa.int64())),
            }
        )

    def sets(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and their offsets."""
        words = split_words(block["text"].combine_chunks(), ASCII_SPACE)
        word_counts = np.diff(words.offsets)
        # Zero-pad each text so that one with too few words still produces a single shingle.
        padded_offsets = lengths_to_offsets(word_counts + self.n_words)
        padded = np.zeros(padded_offsets[-1], np.uint64)
        padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes()
        hashes = np.zeros_like(padded)
        for shift in range(self.n_words):
            hashes = mix_hashes(hashes) + np.roll(padded, -shift)

        n_shingles = np.maximum(word_counts - self.n_words + 1, word_counts > 0)
        hashes = hashes[concat_ranges(padded_offsets[:-1], n_shingles)]
        offsets = lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = mark_run_starts(hashes)
        is_first[offsets[:-1][n_shingles > 0]] = True
        return hashes[is_first], lengths_to_offsets(row_sums(is_first, offsets))
