"""Heavy-hitter detection without an exact count of every distinct value.

Each task builds a fixed-size frequent-items sketch (Misra and Gries, 1982), and the sketches are
merged by tree aggregation. Only the sketches are shuffled, regardless of key cardinality.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import quoted
from leafledger.runtime import choose_task_count

# With this many counters per share, a count is overestimated by at most a sixth of a share.
_COUNTERS_PER_SHARE = 16
# Spark's limit on the number of counters in a sketch.
_MAX_COUNTERS = 1_000_000
# Number of sketches merged by each task.
_FAN_IN = 256

MAX_SHARES = _MAX_COUNTERS // _COUNTERS_PER_SHARE


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[Sequence[str]], n_shares: int
) -> DataFrame:
    """For each key, find every value that occurs in more than ``1 / n_shares`` of the rows.

    Returns ``key_no``, the value's ``hash``, its ``count`` (never an underestimate) and the
    ``total`` row count. Values just below the threshold may also be included, but each key yields
    fewer than ``2 * n_shares`` rows.
    """
    if not 1 <= n_shares <= MAX_SHARES:
        raise ValueError(f"The rows can be cut into 1 to {MAX_SHARES} shares.")
    n_counters = _COUNTERS_PER_SHARE * n_shares
    n_groups = math.ceil(choose_task_count(df, all_cores=True) / _FAN_IN)
    hashes = F.posexplode(F.array(*(F.xxhash64(*key) for key in keys))).alias(
        "key_no", "hash"
    )
    sketches = (
        df.select(hashes)
        .withColumn("group", F.spark_partition_id() % n_groups)
        .groupBy("key_no", "group")
        .agg(
            F.expr(f"approx_top_k_accumulate(hash, {n_counters}) AS summary"),
            F.expr("count(1) AS total"),
        )
    )
    while n_groups > 1:
        n_groups = math.ceil(n_groups / _FAN_IN)
        sketches = sketches.groupBy(
            "key_no", F.expr(f"group % {n_groups} AS group")
        ).agg(
            F.expr(f"approx_top_k_combine(summary, {n_counters}) AS summary"),
            F.expr("sum(total) AS total"),
        )
    top_k_expr = (
        f"inline(approx_top_k_estimate(summary, {2 * n_shares})) AS (hash, count)"
    )
    return sketches.selectExpr("key_no", top_k_expr, "total").filter(
        f"count > total / {n_shares}"
    )


def find_dominant_values(
    df: DataFrame, columns: Sequence[str], one_in: int
) -> DataFrame:
    """Return each ``column_name`` and ``value`` (including null) in over ``1 / one_in`` of rows.

    ``n_rows`` and ``n_all_rows`` are exact: a second pass counts only the heavy-hitter candidates.
    """
    string_df = df.selectExpr(
        *(f"string({quoted(name)}) AS {quoted(name)}" for name in columns)
    )
    candidates = find_heavy_hitters(
        string_df, [[quoted(name)] for name in columns], one_in
    ).drop("count")
    values = string_df.selectExpr(
        f"posexplode(array({quoted(*columns)})) AS (key_no, value)"
    )
    values = values.withColumn("hash", F.xxhash64("value"))
    # Safe to broadcast: there are fewer than ``2 * one_in`` candidates per column.
    values = values.join(F.broadcast(candidates), ["key_no", "hash"])
    counts = (
        values.groupBy("key_no", "value", "total")
        .count()
        .filter(f"count * {one_in} > total")
    )
    return counts.withColumn(
        "column_name", F.get(F.lit(list(columns)), "key_no")
    ).selectExpr("column_name", "value", "count AS n_rows", "total AS n_all_rows")
