"""Find benchmark passages in a corpus by multi-pattern search (Wu and Manber, 1994).

The alphabet is the benchmark's vocabulary, and the patterns are its word windows (n-grams). A shift
table lets a cursor skip positions where no window can end. Where the shift is 0, the suffix hash
selects a bucket of candidate windows, which are then verified word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import as_column, union_by_name, with_expressions
from leafledger.llm.arrays import (
    ASCII_NON_ALPHANUMERIC,
    bounded_slices,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    mix_hashes,
    split_words,
    struct_array,
)
from leafledger.llm.columns import to_utf8_bytes, with_arrow_columns
from leafledger.operators.joins import lookup
from leafledger.operators.ordered import RunningAggregate, prefix_scan
from leafledger.runtime import materialize

_BLOCK_WORDS = 3
# The scan is vectorized over many cursors, each covering a lane of this many words.
_LANE_WORDS = 128
_COMPARISON_BATCH_SIZE = 1 << 20

# Spans from different benchmark partitions may overlap.
_COVERED_WORD_COUNT_SQL = """aggregate(
    hit_spans, named_struct('n', 0L, 'reach', 0L),
    (seen, span) -> named_struct(
        'n', seen.n + greatest(0, span.end - greatest(span.start, seen.reach)),
        'reach', greatest(seen.reach, span.end)),
    seen -> seen.n)"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    text_column: str = "text",
    item_columns: tuple[str, str] = ("item_id", "text"),
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans``, ``n_hit``, ``item_ids`` and ``contaminated`` to every row.

    Text is split on ASCII punctuation, whitespace and control characters, and ASCII letters are
    lowercased. Every sequence of ``window`` consecutive words in an item is a pattern; a shorter
    item is a single pattern. Words covered by a match are hits, and spans are zero-based,
    end-exclusive word offsets. A document is contaminated if it has hits and they make up at least
    ``min_percent`` percent of its words.

    The benchmark is measured and sent to tasks in partitions of at most ``part_bytes`` plus one
    item. A single partition needs no shuffle; otherwise the corpus is scanned once per partition.

    Null and empty texts have no words in either input, and long texts are not truncated. Duplicate
    documents each get a result. Item ids are deduplicated, and items with a null id still match.
    An empty benchmark matches nothing. Other columns pass through unless an output column replaces
    them.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    item_id, item_text = item_columns
    items = benchmark.select(
        as_column(item_id).alias("item_id"), to_utf8_bytes(item_text).alias("text")
    )
    items = items.filter("length(text) > 0")
    schema = f"""n_words bigint, hit_spans array<struct<start: bigint, end: bigint>>,
                 item_ids array<{items.schema["item_id"].dataType.simpleString()}>"""

    def search_partition(rows: DataFrame, partition: DataFrame) -> DataFrame:
        searcher = _BenchmarkSearcher(partition.toArrow(), window)
        return with_arrow_columns(
            rows, to_utf8_bytes(text_column), searcher.search, schema
        )

    first_partition, *other_partitions = _partition_benchmark(items, part_bytes)
    results = search_partition(docs, first_partition)
    if other_partitions:
        results = _merge_hits(
            results, (search_partition(docs, p) for p in other_partitions), text_column
        )
    results = with_expressions(
        results,
        n_hit=_COVERED_WORD_COUNT_SQL,
        item_ids="sort_array(array_distinct(array_compact(item_ids)))",
    )
    return with_expressions(
        results, contaminated=f"n_hit > 0 AND 100 * n_hit >= {min_percent} * n_words"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text", **options
) -> DataFrame:
    """Drop the rows flagged by `find_contamination`, preserving the original columns."""
    rows = docs.select(F.struct("*").alias("row"), as_column(text_column).alias("text"))
    return (
        find_contamination(rows, benchmark, **options)
        .filter("NOT contaminated")
        .select("row.*")
    )


def _partition_benchmark(items: DataFrame, part_bytes: int) -> list[DataFrame]:
    item_bytes = F.expr("length(text) + coalesce(octet_length(string(item_id)), 0)")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= part_bytes:
        return [items]
    numbered = materialize(
        items.withColumn("row_no", F.monotonically_increasing_id()), "items"
    )
    aggregates = {"before": RunningAggregate("sum", item_bytes, inclusive=False)}
    with_offsets = prefix_scan(numbered, ["row_no"], aggregates, keep=True).rows
    return [
        with_offsets.filter(F.col("before").between(start, start + part_bytes - 1))
        for start in range(0, total_bytes, part_bytes)
    ]


def _merge_hits(
    results: DataFrame, other_results: Iterator[DataFrame], text_column: str
) -> DataFrame:
    """Merge in hits from the other partitions, aggregated to one row per distinct matching text."""
    digest = F.sha2(to_utf8_bytes(text_column), 256).alias("digest")
    hits = union_by_name(
        materialize(rows.select(digest, "hit_spans", "item_ids"), "hits")
        for rows in other_results
    )
    array_columns = ("hit_spans", "item_ids")
    hits_by_digest = hits.filter("size(hit_spans) > 0").groupBy("digest")
    hits_by_digest = hits_by_digest.agg(
        *(F.flatten(F.collect_set(name)).alias(name) for name in array_columns)
    )
    rows = results.select(
        F.struct("*").alias("row"), digest, F.monotonically_increasing_id()
    )
    rows = materialize(rows.toDF("row", "digest", "row_no"), "searched")
    row = F.col("row")
    for name in array_columns:
        merged_sql = f"sort_array(concat(row.{name}, coalesce({name}, array())))"
        row = row.withField(name, F.expr(merged_sql))
    return (
        lookup(rows, hits_by_digest, ["digest"], ["row_no"])
        .select(row.alias("row"))
        .select("row.*")
    )


class WindowTable:
    """Shift table and suffix buckets for the distinct windows of ``length`` words at ``starts``."""

    def __init__(
        self, words: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ):
        windows = np.lib.stride_tricks.sliding_window_view(words, length)[starts]
        _, first_indices, inverse = np.unique(
            windows, axis=0, return_index=True, return_inverse=True
        )
        self.length = length
        self._words = words
        self._starts = starts[first_indices]
        window_ids, self.items = np.divmod(
            np.unique(inverse.ravel() << 32 | items), 1 << 32
        )
        self.item_offsets = lengths_to_offsets(np.bincount(window_ids))

        self._block = min(_BLOCK_WORDS, (length + 1) // 2)
        n_slots = 1 << (16 * min(len(words), len(first_indices) * length)).bit_length()
        self._shifts = np.full(
            n_slots, length - self._block + 1, np.min_scalar_type(length)
        )
        for block_end in range(self._block - 1, length):
            slots = self._slots(words, self._starts + block_end)
            self._shifts[slots] = length - 1 - block_end
        self._by_suffix = np.argsort(slots)
        self._suffixes = slots[self._by_suffix]

    def _slots(self, words: np.ndarray, end_positions: np.ndarray) -> np.ndarray:
        """Hash the word blocks ending at ``end_positions`` to shift table slots."""
        hashes = np.zeros(len(end_positions), np.uint64)
        for offset in range(self._block):
            hashes = mix_hashes(hashes + words[end_positions - offset])
        return (hashes % len(self._shifts)).astype(np.int32)

    def stops(self, words: np.ndarray) -> np.ndarray:
        """Return the candidate window end positions that the shift table cannot rule out."""
        cursors = np.arange(self.length - 1, len(words), _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, len(words))
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._slots(words, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < limits
            cursors = cursors[in_bounds]
            limits = limits[in_bounds]
        return np.concatenate(candidate_ends)

    def occurrences(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and window id of every match."""
        candidate_ends = self.stops(words)
        slots = self._slots(words, candidate_ends)
        bucket_starts = np.searchsorted(self._suffixes, slots)
        bucket_sizes = np.searchsorted(self._suffixes, slots, "right") - bucket_starts
        matches = [(candidate_ends[:0], candidate_ends[:0])]
        for batch in bounded_slices(bucket_sizes, _COMPARISON_BATCH_SIZE):
            positions = np.repeat(
                candidate_ends[batch] + 1 - self.length, bucket_sizes[batch]
            )
            window_ids = self._by_suffix[
                concat_ranges(bucket_starts[batch], bucket_sizes[batch])
            ]
            for step in range(self.length):
                is_match = (
                    words[positions + step]
                    == self._words[self._starts[window_ids] + step]
                )
                positions = positions[is_match]
                window_ids = window_ids[is_match]
            matches.append((positions, window_ids))
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


class _BenchmarkSearcher:
    """Searches texts for the windows of one benchmark partition.

    Each window length has its own table, so short items do not reduce the shifts for longer ones.
    """

    def __init__(self, items: pa.Table, window: int):
        tokens = split_words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
        self._item_ids = items["item_id"].combine_chunks()
        # Token id 0 is reserved for out-of-vocabulary words.
        self._letters = {
            word: token_id for token_id, word in enumerate(tokens.spellings(), 1)
        }
        words = (tokens.codes + 1).astype(np.uint32)
        n_words = np.diff(tokens.offsets)
        lengths = np.minimum(n_words, window)
        self._tables = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            n_windows = n_words[item_indices] - length + 1
            starts = concat_ranges(tokens.offsets[item_indices], n_windows)
            self._tables.append(
                WindowTable(words, starts, np.repeat(item_indices, n_windows), length)
            )

    def search(self, texts: pa.Array) -> pa.StructArray:
        tokens = split_words(texts, ASCII_NON_ALPHANUMERIC)
        token_ids = np.array(
            [self._letters.get(word, 0) for word in tokens.spellings()], np.uint32
        )
        words = token_ids[tokens.codes]
        n_words = np.diff(tokens.offsets)
        word_to_text = lengths_to_row_indices(n_words)
        match_lengths = np.zeros(len(words), np.int64)
        text_item_pairs = [word_to_text[:0]]
        for table in self._tables:
            positions, window_ids = table.occurrences(words)
            in_same_text = (
                word_to_text[positions] == word_to_text[positions + table.length - 1]
            )
            positions = positions[in_same_text]
            window_ids = window_ids[in_same_text]
            match_lengths[positions] = table.length
            hit_texts, window_ids = np.divmod(
                np.unique(word_to_text[positions] << 32 | window_ids), 1 << 32
            )
            starts = table.item_offsets[window_ids]
            n_items = table.item_offsets[window_ids + 1] - starts
            text_item_pairs.append(
                np.repeat(hit_texts, n_items) << 32
                | table.items[concat_ranges(starts, n_items)]
            )

        def group_by_text(values: pa.Array, text_indices: np.ndarray) -> pa.Array:
            return list_array(
                values,
                lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
            )

        hit_texts, hit_items = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 1 << 32
        )
        starts, ends = _merge_overlapping_spans(match_lengths)
        text_offsets = tokens.offsets[word_to_text[starts]]
        spans = struct_array(start=starts - text_offsets, end=ends - text_offsets)
        return struct_array(
            n_words=n_words,
            hit_spans=group_by_text(spans, word_to_text[starts]),
            item_ids=group_by_text(self._item_ids.take(hit_items), hit_texts),
        )


def _merge_overlapping_spans(
    match_lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge matches into disjoint spans, given the length of the match starting at each position."""
    starts = np.flatnonzero(match_lengths)
    max_ends = np.maximum.accumulate(starts + match_lengths[starts])
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = starts[1:] >= max_ends[:-1]
    return starts[is_span_start], max_ends[np.roll(is_span_start, -1)]
