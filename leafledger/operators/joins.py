"""Skew-resistant joins."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import quoted, union_by_name
from leafledger.operators.frequent import MAX_SHARES, find_heavy_hitters
from leafledger.runtime import (
    SORT_FAN_OUT,
    broadcast_limit,
    deal,
    fits_broadcast,
    in_parallel,
    input_bytes,
    materialize,
    shuffle_partitions,
    choose_task_count,
)

_SALT = "_salt"
_TASK = "_task"
_BLOCK_SIZE = 4_096
_TILE_ROWS = 100
_PREFILTER_RATIO = 10
_MAX_PUSHDOWN_VALUES = 1_000
# Number of 64-bit words in the Bloom filter, capping its bitset at 4 MB for any number of keys.
_FILTER_WORDS = 1 << 19


class Lookup(NamedTuple):
    """A lookup table that is unique on its ``key`` columns.

    ``stored`` marks a table that is a full scan of its files, so materializing it again would not
    improve the size estimate.
    """

    table: DataFrame
    key: Sequence[str]
    stored: bool = False


def null_safe_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's key columns."""
    aliases = {name: f"_right_{name}" for name in key}
    condition = " AND ".join(
        f"{quoted(name)} <=> {quoted(alias)}" for name, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    return joined if how in ("semi", "anti") else joined.drop(*aliases.values())


def join_in_blocks(
    rows: DataFrame, tables: Sequence[DataFrame], key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on a key that starts with a sequential id, co-partitioning blocks of consecutive ids.

    Adjacent rows share a file and sheet and have increasing ids. Keeping them together compresses
    much better than hash partitioning row by row, both in the shuffle and in any output files.
    """
    if not all(map(fits_broadcast, tables)):
        n_tasks = max(
            choose_task_count(df, fan_out=SORT_FAN_OUT) for df in (rows, *tables)
        )
        partition_id = F.expr(
            f"pmod(hash({quoted(key[0])} div {_BLOCK_SIZE}), {n_tasks})"
        )
        rows, *tables = (
            df.withColumn(_TASK, partition_id).repartitionById(n_tasks, _TASK)
            for df in (rows, *tables)
        )
        key = [*key, _TASK]
    for table in tables:
        rows = rows.join(table, list(key), how)
    return rows.drop(_TASK)


def prefilter_by_keys(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Prune ``stored`` with a semi join if ``keys`` is broadcastable and comparatively small.

    Never shuffles ``stored``. This is only an optimization: callers must not rely on it to filter.
    """
    if fits_broadcast(keys) and _PREFILTER_RATIO * input_bytes(keys) <= (
        input_bytes(stored) or 0
    ):
        return null_safe_join(stored, keys, keys.columns, "semi")
    return stored


class BloomSplit(NamedTuple):
    """Rows that may match a set of keys, and rows that definitely do not."""

    candidates: DataFrame
    others: DataFrame


def split_by_bloom_filter(rows: DataFrame, keys: DataFrame) -> BloomSplit:
    """Split rows by a Bloom filter of ``keys`` without shuffling them. Small inputs are not split.

    Only the candidates need an exact join afterwards. Matching is null-safe, and rows with equal
    keys stay together. The filter size is capped, so the false positive rate grows with more keys.
    """
    # Equal keys only hash to the same value if their types match.
    if (
        input_bytes(keys) is None
        or fits_broadcast(rows)
        or set(keys.dtypes) - set(rows.dtypes)
    ):
        return BloomSplit(rows, rows.limit(0))
    key_hash = f"xxhash64({quoted(*keys.columns)})"
    word_index = F.expr(f"shiftright({key_hash}, 12) & {_FILTER_WORDS - 1}")
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (0, 6)
    )
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.expr(f"(({bitmask}) & ~coalesce(_bits, 0L)) = 0")
    return BloomSplit(
        *(
            joined.filter(cond).drop("_word", "_bits")
            for cond in (may_match, ~may_match)
        )
    )


def filter_by_values(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Keep the rows whose column of the same name matches one of the non-null ``values``.

    A small set of values becomes a predicate pushed down to the scan; a larger one is joined.
    """
    (column,), values = values.columns, values.dropna().distinct()
    literals = [
        value for (value,) in values.orderBy(column).take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    if len(literals) <= _MAX_PUSHDOWN_VALUES:
        return rows.filter(rows[column].isin(literals))
    flagged_values = values.withColumn("_is_held", F.lit(True))
    return (
        lookup(rows, flagged_values, [column], rows.columns)
        .filter("_is_held")
        .drop("_is_held")
    )


def measured(table: DataFrame) -> DataFrame:
    """Materialize a table to get its actual size, unless its input is already broadcastable."""
    skip_materialize = broadcast_limit(table.sparkSession) <= 0 or fits_broadcast(table)
    return table if skip_materialize else materialize(table, "lookup")


def lookup(
    rows: DataFrame, table: DataFrame, key: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Left join a single lookup table; see `resolve_foreign_keys`."""
    return resolve_foreign_keys(rows, [Lookup(table, key)], id_columns)


def resolve_foreign_keys(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    id_columns: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left join each lookup table to add its non-key columns, preserving the row count.

    Tables under the session's broadcast threshold are left for Spark to broadcast. A table whose
    input exceeds it is materialized first to get its actual size. For all tables too large to
    broadcast, skewed join keys are detected in a single pass. Keys with more than one task's share
    of the rows are salted by ``id_columns``, and only their lookup rows are replicated.
    ``key_source`` is an optional DataFrame with the same keys as ``rows`` that is cheaper to scan.
    """

    def prepare_table(spec: Lookup) -> DataFrame:
        return spec.table if spec.stored else measured(spec.table)

    tables = in_parallel(
        rows.sparkSession, (partial(prepare_table, spec) for spec in lookups)
    )
    shuffle_keys = {
        i: lookups[i].key for i, table in enumerate(tables) if not fits_broadcast(table)
    }
    keys_df = rows if key_source is None else key_source
    salt_counts = dict(
        zip(
            shuffle_keys,
            compute_salt_counts(keys_df, list(shuffle_keys.values())),
            strict=True,
        )
    )
    resolved = rows
    for i, (table, spec) in enumerate(zip(tables, lookups, strict=True)):
        if salt_counts.get(i):
            resolved = _salted_join(
                resolved, table, spec.key, id_columns, salt_counts[i]
            )
        else:
            resolved = null_safe_join(resolved, table, spec.key, "left")
    return resolved


def compute_salt_counts(
    rows: DataFrame, keys: Sequence[Sequence[str]]
) -> list[dict[int, int]]:
    """For each key, map the hash of every value exceeding one task's share to its salt count.

    Values come from `find_heavy_hitters`, so the task count bounds what is collected to the driver.
    Each salt count is the smallest power of two that gives buckets of at most half a share.
    """
    salt_counts: list[dict[int, int]] = [{} for _ in keys]
    if not keys:
        return salt_counts
    n_tasks = max(
        choose_task_count(rows, all_cores=True), shuffle_partitions(rows.sparkSession)
    )
    n_shares = min(n_tasks, MAX_SHARES)
    for key_no, key_hash, n_rows, total in find_heavy_hitters(
        rows, keys, n_shares
    ).collect():
        if n_rows > (rows_per_task := math.ceil(total / n_shares)):
            salt_counts[key_no][key_hash] = 2 ** math.ceil(
                math.log2(2 * n_rows / rows_per_task)
            )
    return salt_counts


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: Sequence[str],
    id_columns: Sequence[str],
    salt_counts: Mapping[int, int],
) -> DataFrame:
    # Equal keys only hash to the same value if their types match.
    table = table.withColumns(
        {name: table[name].cast(rows.schema[name].dataType) for name in key}
    )
    when_clauses = (
        f"WHEN xxhash64({quoted(*key)}) IN ({', '.join(map(str, hashes))}) THEN {n}"
        for n, hashes in groupby(
            sorted(salt_counts, key=salt_counts.get), salt_counts.get
        )
    )
    n_salts = f"CASE {' '.join(when_clauses)} ELSE 1 END"
    salted = rows.withColumn(
        _SALT, F.expr(f"pmod(hash({quoted(*id_columns)}), {n_salts})")
    )
    replicated = table.withColumn(_SALT, F.expr(f"explode(sequence(0, {n_salts} - 1))"))
    return null_safe_join(salted, replicated, [*key, _SALT], "left").drop(_SALT)


def tiled_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join that tolerates skew on either side.

    Both sides of a hot key are split into buckets, and each pair of buckets forms a tile that is
    partitioned independently. Tiles stay small whichever side is skewed, and each pair of rows is
    joined only once.
    """
    sides = {"_left": left, "_right": right}
    tagged_keys = union_by_name(
        df.selectExpr(*map(quoted, key), f"1 AS {s}") for s, df in sides.items()
    )
    bucket_counts = (
        F.expr(f"int(ceil(count({s}) / {_TILE_ROWS})) AS _n{s}") for s in sides
    )
    hot_keys = (
        tagged_keys.groupBy(*key)
        .agg(*bucket_counts)
        .filter("_n_left > 1 OR _n_right > 1")
    )
    hot_keys = Lookup(materialize(hot_keys, "tiles"), key, stored=True)

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        columns = sides[side].columns
        rows = resolve_foreign_keys(sides[side], [hot_keys], columns).fillna(
            1, ["_n_left", "_n_right"]
        )
        return rows.filter(f"_n{other_side} > 0").selectExpr(
            *map(quoted, columns),
            f"pmod(hash({quoted(*columns)}), _n{side}) AS {side}",
            f"explode(sequence(0, _n{other_side} - 1)) AS {other_side}",
        )

    tile_key = [*key, *sides]
    joined = deal(assign_tiles("_left", "_right"), tile_key).join(
        assign_tiles("_right", "_left"), tile_key
    )
    return joined.drop(*sides)
