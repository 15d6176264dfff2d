"""Distributed running aggregates (prefix scans) over an ordered table.

An unpartitioned window runs in a single task, and partitioning by sheet is little better when one
sheet holds a third of the rows. Instead, rows are range partitioned at sampled split points.
The window runs within each range and is combined with a carry from the preceding ranges.
A row's range depends only on its key, so task retries are deterministic, and the choice of
split points affects only load balancing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import starmap
from operator import and_
from typing import Any, Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from leafledger.frames import (
    as_column,
    literal_struct_array,
    quoted,
    with_column_evaluated_once,
)
from leafledger.functions.text import is_blank
from leafledger.operators.joins import lookup
from leafledger.runtime import (
    SORT_FAN_OUT,
    input_bytes,
    materialize_with_metrics,
    choose_task_count,
)

Record = dict[str, Any]

_RANGE = "_range"
_IS_LAST = "_is_last"
_MIN_ROWS_PER_RANGE = 4_000
_SAMPLES_PER_RANGE = 64
_MAX_SAMPLES = 1_000_000
# Deliberately high estimate of a row's size on disk, so that downsampling leaves enough keys.
_ROW_BYTES = 200


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate: the cumulative ``sum`` or the ``last`` non-null value.

    ``inclusive`` includes the current row. ``per_group`` resets the aggregate for each group.
    """

    fold: Literal["sum", "last"]
    value: Column
    inclusive: bool = True
    per_group: bool = False


class ScanResult(NamedTuple):
    """The rows with their running aggregates, and the final value of each global aggregate."""

    rows: DataFrame
    totals: Record


def sample_split_points(df: DataFrame, order: Sequence[str]) -> list[Record]:
    """Sample ascending split points that divide a DataFrame into ranges of similar size.

    Keys are downsampled by hash and one is kept per bucket, bounding the sample without a count.
    """
    n_tasks = choose_task_count(df, all_cores=True, fan_out=SORT_FAN_OUT)
    n_samples = min(n_tasks * _SAMPLES_PER_RANGE, _MAX_SAMPLES)
    sample_interval = max(1, (input_bytes(df) or 0) // (n_samples * _ROW_BYTES))
    key = quoted(*order)
    sample = (
        df.filter(f"xxhash64({key}) % {sample_interval} = 0")
        .groupBy(F.expr(f"pmod(xxhash64({key}) div {sample_interval}, {n_samples})"))
        .agg(
            F.expr(f"min_by(struct({key}), xxhash64({key})) AS key"),
            F.expr("count(1) AS n"),
        )
        .orderBy("key")
        .take(n_samples)
    )
    n_ranges = _range_count(sample_interval * sum(row.n for row in sample), n_tasks)
    keys = [row.key.asDict(recursive=True) for row in sample] or [dict.fromkeys(order)]
    split_indices = {len(keys) * i // n_ranges for i in range(1, n_ranges)}
    return [keys[index] for index in sorted(split_indices)]


def even_split_points(df: DataFrame, column: str, max_value: int) -> list[Record]:
    """Compute even split points for a gapless column from 1 to ``max_value``, without a scan."""
    n_ranges = _range_count(max_value, choose_task_count(df, all_cores=True))
    return [{column: 1 + max_value * i // n_ranges} for i in range(1, n_ranges)]


def _range_count(n_rows: int, n_tasks: int) -> int:
    return max(2, min(n_tasks, n_rows // _MIN_ROWS_PER_RANGE))


def prefix_scan(
    df: DataFrame,
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    *,
    group: Sequence[str] = (),
    splits: Sequence[Record] | None = None,
    keep: bool = False,
    merge: Callable[[DataFrame, WindowSpec], DataFrame] | None = None,
) -> ScanResult:
    """Add running aggregates ordered by (``group``, ``order``), which must be unique per row.

    All aggregates share one shuffle. The input is read a second time, pruned to the required
    columns, unless ``keep`` materializes the result; use that for expensive or reused DataFrames.
    ``merge`` optionally combines rows with the same sort key first, given a window partitioned by
    that key. It reuses the same shuffle.
    """
    key = [*group, *order]
    if splits is None:
        splits = sample_split_points(df, key)
    ranges = _Ranges(splits, StructType([df.schema[name] for name in key]), group)

    partitioned = ranges.partition(df)
    if merge:
        partitioned = merge(partitioned, Window.partitionBy(_RANGE, *key))
    # Evaluate the aggregate inputs after the shuffle to avoid shuffling the same data twice.
    values = {_value_column_name(name): agg.value for name, agg in columns.items()}
    windowed = partitioned.withColumns(values).withColumns(
        {
            _local_column_name(name): _running_value_in_range(
                name, columns[name], group, order
            )
            for name in columns
        }
    )
    temp_columns = {_RANGE, *values, *map(_local_column_name, columns)}
    output_columns = [
        name
        for name in dict.fromkeys([*windowed.columns, *columns])
        if name not in temp_columns
    ]
    # Safe to collect: there is one subtotal per range, so the task count bounds their number.
    if keep:
        windowed, subtotals = _materialize_with_subtotals(windowed, columns, ranges)
    else:
        labelled = partitioned if merge else ranges.label(df)
        subtotals = _collect_range_subtotals(
            labelled.withColumns(values), columns, ranges
        )
    *carries, totals = _compute_carries(subtotals, columns, ranges)

    carry_schema = StructType(
        [
            StructField(n, windowed.schema[_local_column_name(n)].dataType)
            for n in columns
        ]
    )
    carry = F.get(literal_struct_array(carries, carry_schema), _RANGE)
    result = windowed.withColumns(
        {name: _add_carry(name, columns[name], carry[name], ranges) for name in columns}
    )
    return ScanResult(result.selectExpr(*map(quoted, output_columns)), totals)


@dataclass(frozen=True)
class _Ranges:
    """Range partitioner: range ``i`` spans split ``i - 1`` (inclusive) to ``i`` (exclusive)."""

    splits: Sequence[Record]
    key: StructType
    group: Sequence[str]

    def label(self, df: DataFrame) -> DataFrame:
        """Assign each row its range id by binary search, using one projection per search level."""
        key = F.struct(*self.key.names)
        df = df.withColumn(_RANGE, F.lit(0))
        for level in reversed(range(len(self.splits).bit_length())):
            step = 1 << level
            pivots = literal_struct_array(self.splits[step - 1 :: 2 * step], self.key)
            upper_half = F.when(
                key >= F.get(pivots, _RANGE), F.expr(f"2 * {_RANGE} + 1")
            )
            df = df.withColumn(_RANGE, F.coalesce(upper_half, F.expr(f"2 * {_RANGE}")))
        return df

    def partition(self, df: DataFrame) -> DataFrame:
        return self.label(df).repartitionById(len(self.splits) + 1, _RANGE)

    def in_group_of_split(self, offset: int) -> Column:
        """Check whether a row is in the same group as its range's upper (0) or lower (-1) bound."""
        schema = StructType([self.key[name] for name in self.group])
        groups = literal_struct_array(
            [self._group_of(split) for split in self.splits], schema
        )
        return F.equal_null(
            F.struct(*self.group), F.get(groups, F.expr(f"{_RANGE} + {offset}"))
        )

    def lies_within_one_group(self, index: int) -> bool:
        bounds = self.splits[max(index - 1, 0) : index + 1]
        return len(bounds) == 2 and self._group_of(bounds[0]) == self._group_of(
            bounds[1]
        )

    def _group_of(self, split: Record) -> Record:
        return {name: split[name] for name in self.group}


def _value_column_name(name: str) -> str:
    return f"_value_{name}"


def _local_column_name(name: str) -> str:
    return f"_local_{name}"


def _running_value_in_range(
    name: str, agg: RunningAggregate, group: Sequence[str], order: Sequence[str]
) -> Column:
    if agg.per_group:
        window = Window.partitionBy(_RANGE, *group).orderBy(*order)
    else:
        window = Window.partitionBy(_RANGE).orderBy(*group, *order)
    frame = window.rowsBetween(Window.unboundedPreceding, 0 if agg.inclusive else -1)
    value = quoted(_value_column_name(name))
    return (F.sum(value) if agg.fold == "sum" else F.last(value, True)).over(frame)


def _carry_out_value(value: Column, agg: RunningAggregate, ranges: _Ranges) -> Column:
    """For per-group aggregates, keep the value only if its group continues into the next range."""
    return F.when(ranges.in_group_of_split(0), value) if agg.per_group else value


def _collect_range_subtotals(
    df: DataFrame, columns: Mapping[str, RunningAggregate], ranges: _Ranges
) -> list[Row]:
    def build_subtotal(name: str, agg: RunningAggregate) -> Column:
        value = quoted(_value_column_name(name))
        if agg.fold == "sum":
            return F.sum(value).alias(name)
        sort_key = f"if({value} IS NULL, NULL, struct({quoted(*ranges.key.names)}))"
        return F.expr(f"max_by({value}, {sort_key}) AS {quoted(name)}")

    carry_values = {
        _value_column_name(n): _carry_out_value(
            as_column(_value_column_name(n)), columns[n], ranges
        )
        for n in columns
    }
    has_value = " OR ".join(f"{quoted(name)} IS NOT NULL" for name in carry_values)
    filtered = with_column_evaluated_once(
        df.withColumns(carry_values), "_counts", F.expr(has_value)
    ).filter("_counts")
    return (
        filtered.groupBy(_RANGE)
        .agg(*starmap(build_subtotal, columns.items()))
        .collect()
    )


def _materialize_with_subtotals(
    df: DataFrame, columns: Mapping[str, RunningAggregate], ranges: _Ranges
) -> tuple[DataFrame, list[Row]]:
    """Materialize the rows, collecting each range's subtotal from its last row in the same pass."""

    def build_subtotal(name: str, agg: RunningAggregate) -> Column:
        value = as_column(_local_column_name(name))
        if not agg.inclusive:
            value = _combine(agg, value, as_column(_value_column_name(name)))
        return _carry_out_value(value, agg, ranges).alias(name)

    range_window = f"PARTITION BY {_RANGE} ORDER BY {quoted(*ranges.key.names)}"
    flagged = df.withColumn(
        _IS_LAST, F.expr(f"lead({_RANGE}) OVER ({range_window}) IS NULL")
    )
    subtotals = F.when(
        flagged[_IS_LAST], F.struct(_RANGE, *starmap(build_subtotal, columns.items()))
    )
    # Drop overwritten columns and the inputs of inclusive aggregates; neither is read again.
    overwritten = [name for name in columns if name not in ranges.key.names]
    flagged = flagged.drop(
        *overwritten,
        *(_value_column_name(name) for name in columns if columns[name].inclusive),
    )
    materialized, metrics = materialize_with_metrics(
        flagged, "ordered", F.collect_list(subtotals).alias("ends")
    )
    return materialized.drop(_IS_LAST), metrics["ends"]


def _compute_carries(
    subtotals: Sequence[Row], columns: Mapping[str, RunningAggregate], ranges: _Ranges
) -> list[Record]:
    """Return the carry-in of each range, followed by the carry-out of the last range."""
    subtotals_by_range = {row[_RANGE]: row.asDict(recursive=True) for row in subtotals}
    carries = [dict.fromkeys(columns)]
    for index in range(len(ranges.splits) + 1):
        carry_out = {}
        for name, agg in columns.items():
            propagates = not agg.per_group or ranges.lies_within_one_group(index)
            carry_in = carries[-1][name] if propagates else None
            subtotal = subtotals_by_range.get(index, {}).get(name)
            if subtotal is None or carry_in is None:
                carry_out[name] = carry_in if subtotal is None else subtotal
            else:
                carry_out[name] = carry_in + subtotal if agg.fold == "sum" else subtotal
        carries.append(carry_out)
    return carries


def _add_carry(
    name: str, agg: RunningAggregate, carry: Column, ranges: _Ranges
) -> Column:
    if agg.per_group:
        carry = F.when(ranges.in_group_of_split(-1), carry)
    return _combine(agg, carry, as_column(_local_column_name(name)))


def _combine(agg: RunningAggregate, earlier: Column, later: Column) -> Column:
    if agg.fold == "sum":
        return F.zeroifnull(earlier) + F.zeroifnull(later)
    return F.coalesce(later, earlier)


def sort_source_order(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort for output. The last column is the row number, compared numerically even if a string."""
    return df.orderBy(*order[:-1], df[order[-1]].cast("bigint"))


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    name: str = "row_no",
    *,
    partition_by: Sequence[str] = (),
    keep: bool = False,
) -> DataFrame:
    """Number the rows from 1 without gaps, over the whole table or within each group."""
    running_count = RunningAggregate("sum", F.lit(1), per_group=bool(partition_by))
    return prefix_scan(
        df, order, {name: running_count}, group=partition_by, keep=keep
    ).rows


def fill_down(
    df: DataFrame,
    columns: Sequence[str],
    order: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Forward-fill nulls with each column's last non-null value. Leading nulls remain null."""
    fills = {
        name: RunningAggregate("last", df[name], per_group=bool(partition_by))
        for name in columns
    }
    return prefix_scan(df, order, fills, group=partition_by).rows


def preceding_sum(
    df: DataFrame,
    column: str,
    partition_by: Sequence[str],
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add an exclusive running sum per group. Nulls are skipped, and an empty sum is 0."""
    exclusive_sum = RunningAggregate(
        "sum", df[column], inclusive=False, per_group=bool(partition_by)
    )
    return prefix_scan(df, order, {name: exclusive_sum}, group=partition_by).rows


def is_total_candidate(label_columns: Sequence[str], amount_column: str) -> Column:
    """Check whether a row looks like a total: a non-null amount with all labels blank."""
    return reduce(and_, map(is_blank, label_columns), F.isnotnull(amount_column))


def detect_total_rows(
    df: DataFrame,
    label_columns: Sequence[str],
    amount_column: str,
    partition_by: Sequence[str],
    order: Sequence[str],
    *,
    also_fill: Sequence[str] = (),
    keep: bool = False,
) -> DataFrame:
    """Flag total rows at any position in a sheet.

    Adds ``is_candidate``, ``expected_sum`` (the sum of the group's preceding amounts) and
    ``is_total`` (a candidate whose amount equals that sum). Candidates are detected on the raw
    labels; the ``also_fill`` columns are then forward-filled over the whole table, in the same
    shuffle. See `prefix_scan` for ``keep``.
    """
    flagged = df.withColumn(
        "is_candidate", is_total_candidate(label_columns, amount_column)
    )
    columns = {name: RunningAggregate("last", df[name]) for name in also_fill}
    columns["expected_sum"] = RunningAggregate(
        "sum", df[amount_column], inclusive=False, per_group=bool(partition_by)
    )
    result = prefix_scan(flagged, order, columns, group=partition_by, keep=keep).rows
    return result.withColumn(
        "is_total", F.expr(f"is_candidate AND {quoted(amount_column)} = expected_sum")
    )


def lower_median(df: DataFrame, group: Sequence[str], column: str) -> DataFrame:
    """Return each group's exact ``median`` (the lower of two middle values) and ``n_values``."""
    key = [*group, column]
    values = df.dropna(subset=column)
    cumulative_count = {
        "_n_so_far": RunningAggregate("sum", F.expr("count"), per_group=True)
    }
    splits = sample_split_points(values, key)
    counts = values.groupBy(*key).count()
    counts = prefix_scan(
        counts, [column], cumulative_count, group=group, splits=splits, keep=True
    ).rows
    group_sizes = counts.groupBy(*group).agg(F.expr("sum(count) AS n_values"))
    is_median = "2 * _n_so_far >= n_values AND 2 * (_n_so_far - count) < n_values"
    medians = lookup(counts, group_sizes, group, [column]).filter(is_median)
    return medians.select(*group, medians[column].alias("median"), "n_values")
