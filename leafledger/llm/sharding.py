"""Sharding that preserves the source distribution, using proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafledger.frames import as_column
from leafledger.operators.joins import lookup
from leafledger.operators.ordered import (
    RunningAggregate,
    even_split_points,
    number_rows,
    prefix_scan,
)
from leafledger.runtime import materialize_with_metrics


def interleave_shards(
    df: DataFrame,
    n_shards: int,
    *,
    source_column: str = "source",
    id_column: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Each source is ordered by a seeded hash of the id. Row ``r`` of a source with ``n`` rows gets
    the fractional rank (r - 1/2) / n. All rows are sorted by that fraction and split into shards
    whose row counts differ by at most one, so every source is spread evenly across and within
    shards. Both rankings are range-partitioned, so no task sorts an entire source or shard.

    All columns go through two shuffles, so pass only the ones you need. They are returned
    unchanged, including nulls, except that an existing ``shard`` or ``slot`` is overwritten; text
    is not inspected. A null source is treated like any other. Ties on the fraction are broken by
    the hash. Duplicate rows and null ids each get their own slot, and empty input produces an empty
    result.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    hashed = df.select(
        F.struct("*").alias("row"),
        as_column(source_column).alias("source"),
        F.xxhash64(F.lit(seed), as_column(id_column)).alias("draw"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    hashed, metrics = materialize_with_metrics(hashed, "draws")
    n_rows = max(1, metrics["n_rows"])

    ranked = number_rows(
        hashed, ["draw", "row_no"], "rank", partition_by=["source"], keep=True
    )
    ranked = lookup(ranked, hashed.groupBy("source").count(), ["source"], ["row_no"])
    # The scaled fractions are uniformly distributed, so range boundaries need no sampling.
    with_fraction = ranked.withColumn("fraction", F.expr("(rank - 0.5D) / count"))
    with_fraction = with_fraction.withColumn(
        "scaled", F.expr(f"bigint(fraction * {n_rows})")
    )
    with_position = prefix_scan(
        with_fraction,
        ["scaled", "fraction", "draw", "source", "rank"],
        {"place": RunningAggregate("sum", F.lit(1), inclusive=False)},
        splits=even_split_points(hashed, "scaled", n_rows),
    ).rows

    shard = F.expr(f"place * {n_shards} div {n_rows}")
    slot = F.expr(f"place - (shard * {n_rows} + {n_shards - 1}) div {n_shards}")
    row = (
        F.col("row")
        .withField("shard", F.col("shard").cast("int"))
        .withField("slot", slot)
    )
    return (
        with_position.withColumn("shard", shard)
        .select(row.alias("row"))
        .select("row.*")
    )
