"""Exact deduplication by a tree merge of sorted digest runs.

Each batch of digests is first sorted locally into a run. Partition ids are written in a small base,
and in round ``r`` partitions whose ids differ only in digit ``r`` exchange runs: each receives and
merges the digest slices whose digit ``r`` matches its own. Every digest range is thus reduced over
its own binomial tree, each root holds only its share of the data, and duplicates collapse to one
entry per run before every exchange. The texts themselves are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import as_column
from leafledger.llm.arrays import (
    ASCII_SPACE,
    mark_run_starts,
    flatten_bytes,
    list_array,
    struct_array,
)
from leafledger.llm.columns import filter_kept_rows, text_hash, text_or_empty
from leafledger.operators.joins import lookup
from leafledger.runtime import materialize_with_metrics

# A key is the SHA-256 digest plus a collision check: the length and an independent 64-bit hash.
_KEY_BYTES = 32 + 4 + 8


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    ignored: str = ASCII_SPACE.decode(),
    fan_in: int = 4,
    run_rows: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and text hashes for each row.

    Texts are duplicates if they are identical after removing the ``ignored`` characters. The row
    with the longest original text is kept, with ties broken by the smallest id. At every merge
    level, entries with the same digest are combined only if their lengths and a second hash also
    match. Up to ``fan_in`` partitions exchange runs per round, and the partition count is chosen to
    keep each run near ``run_rows`` entries.

    Null and empty texts are treated as equal, and long texts are hashed in full. Null ids sort last
    in ties. Of rows with the same id and text, exactly one is kept. Empty input returns an empty
    result, and no other columns are read.
    """
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs.")
    digests, metrics = materialize_with_metrics(
        _compute_digests(docs, id_column, text_column, ignored), "digests"
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    groups = _tree_merge(
        digests, max(parallelism, math.ceil(metrics["n_rows"] / run_rows)), fan_in
    )
    duplicate_groups = groups.filter("size > 1").selectExpr(
        "key", "struct(doc_id, row_no, size) AS best"
    )
    return lookup(digests, duplicate_groups, ["key"], ["row_no"]).selectExpr(
        "doc_id",
        "if(best IS NULL, doc_id, best.doc_id) AS keep_id",
        "coalesce(best.size, 1) AS group_size",
        "coalesce(best.row_no = row_no, true) AS kept",
        "lower(hex(substring(key, 1, 32))) AS text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Keep the row `find_exact_duplicates` selects for each text, preserving the original columns."""
    decisions = find_exact_duplicates(
        docs, id_column=id_column, text_column=text_column, **options
    )
    return filter_kept_rows(docs, decisions, id_column, text_column)


def _compute_digests(
    docs: DataFrame, id_column: str, text_column: str, ignored: str
) -> DataFrame:
    texts = docs.select(as_column(id_column), text_or_empty(text_column)).toDF(
        "doc_id", "text"
    )
    normalized = F.col("text")
    for character in ignored:
        normalized = F.replace(normalized, F.lit(character))
    return texts.withColumn("bare", normalized.cast("binary")).select(
        F.expr("""unhex(concat(sha2(bare, 256), lpad(hex(length(bare)), 8, '0'),
                            lpad(hex(xxhash64(bare)), 16, '0'))) AS key"""),
        F.char_length("text").alias("n_chars"),
        "doc_id",
        text_hash("text").alias("text_hash"),
        F.monotonically_increasing_id().alias("row_no"),
    )


def _tree_merge(digests: DataFrame, n_runs: int, fan_in: int) -> DataFrame:
    """Reduce to the top-ranked row for each key, along with the ``size`` of its group."""
    n_rounds = next(n for n in count(1) if fan_in**n >= n_runs)
    base = next(b for b in count(2) if b**n_rounds >= n_runs)
    n_slots = base**n_rounds
    entry = F.struct(*digests.columns, F.expr("1L AS size"))
    leaves = digests.select(F.pmod(F.hash("row_no"), n_slots), F.array(entry)).toDF(
        "slot", "run"
    )
    schema = leaves.schema.simpleString()
    # The final level only merges: it routes on the last digit again, leaving the slot unchanged.
    first_level, *later_levels = (
        partial(_merge_and_route, n_slots=n_slots, base=base, place_value=place_value)
        for place_value in [*(base**digit for digit in reversed(range(n_rounds))), 1]
    )
    # Each batch starts in the slot assigned to its first row.
    runs = leaves.mapInArrow(
        lambda batches: chain.from_iterable(first_level([b]) for b in batches), schema
    )
    for level in later_levels:
        runs = runs.repartitionById(n_slots, "slot").mapInArrow(level, schema)
    return runs.selectExpr("inline(run)")


def _merge_and_route(
    batches: Iterable[pa.RecordBatch], n_slots: int, base: int, place_value: int
) -> Iterator[pa.RecordBatch]:
    """Merge the runs received by a slot and split the result by destination slot."""
    received = list(batches)
    if not received:
        return
    slot = received[0]["slot"][0].as_py()
    merged = merge_runs(
        pa.concat_arrays([batch["run"].flatten() for batch in received])
    )
    key_prefixes = _keys(merged).view(">u4")[:: _KEY_BYTES // 4].astype(np.int64)
    root_slots = key_prefixes * n_slots >> 32
    next_slots = (
        slot
        + (root_slots // place_value % base - slot // place_value % base) * place_value
    )
    starts = np.flatnonzero(mark_run_starts(next_slots))
    yield pa.record_batch(
        {
            "slot": next_slots[starts].astype(np.int32),
            "run": list_array(merged, np.append(starts, len(merged))),
        }
    )


def merge_runs(entries: pa.StructArray) -> pa.StructArray:
    """Merge concatenated sorted runs into a single run, keeping the top-ranked entry per key."""
    keys = _keys(entries)
    # NumPy's stable sort is a natural merge sort: it detects the sorted runs and only merges them.
    key_order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(mark_run_starts(keys[key_order]))
    sort_keys = [("n_chars", "descending")]
    sort_keys += [(name, "ascending") for name in ("doc_id", "text_hash", "row_no")]
    rank_order = pc.sort_indices(
        pa.RecordBatch.from_struct_array(entries), sort_keys
    ).to_numpy()
    best_indices = rank_order[
        np.minimum.reduceat(np.argsort(rank_order)[key_order], group_starts)
    ]
    group_sizes = np.add.reduceat(
        entries.field("size").to_numpy()[key_order], group_starts
    )
    fields = dict(
        zip(entries.type.names, entries.take(best_indices).flatten(), strict=True)
    )
    return struct_array(**fields | {"size": group_sizes})


def _keys(entries: pa.StructArray) -> np.ndarray:
    return np.frombuffer(flatten_bytes(entries.field("key"))[0], f"S{_KEY_BYTES}")
