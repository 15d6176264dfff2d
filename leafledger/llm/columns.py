"""Shared helpers for reading text columns, running Arrow UDFs and applying keep/drop decisions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leafledger.frames import ColumnOrName, as_column
from leafledger.llm.arrays import bounded_slices
from leafledger.runtime import materialize_with_metrics

# Bytes or list elements per slice. Intermediate arrays are a few dozen times this size.
_SLICE_SIZE = 1 << 20
# The JVM and the Python worker each hold several copies of a batch, outside Spark's managed heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "8m"


def text_or_empty(text: ColumnOrName) -> Column:
    """Cast to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def to_utf8_bytes(text: ColumnOrName) -> Column:
    return text_or_empty(text).cast("binary")


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a low byte limit for Arrow batches, unless the session already configures one."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)


def with_arrow_columns(
    df: DataFrame,
    values: Column,
    func: Callable[[pa.Array], pa.StructArray],
    schema_ddl: str,
) -> DataFrame:
    """Add or replace the ``schema_ddl`` columns by applying ``func`` to non-null binaries or lists.

    Only ``values`` is sent to Python, and there is no shuffle. ``func`` receives slices of bounded
    size, so its memory use scales with the longest single value rather than the batch size.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_nested(batch.type)
                else pc.binary_length
            )
            for row_slice in bounded_slices(length_func(batch).to_numpy(), _SLICE_SIZE):
                yield func(batch[row_slice])

    result = F.arrow_udf(apply_to_slices, schema)(values)
    return df.withColumns({name: result[name] for name in schema.names})


def text_hash(text: ColumnOrName) -> Column:
    """Hash the text to distinguish rows that share an id."""
    return F.xxhash64(text_or_empty(text))


def filter_kept_rows(
    docs: DataFrame, decisions: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Filter ``docs`` using one decision (``doc_id``, ``text_hash``, ``kept``) per row.

    Only the ids of dropped rows are materialized. Doing so first lets Spark see their size and, if
    they can be broadcast, avoid shuffling the texts. Rows with the same id but different decisions
    are distinguished by their text; if the text is also identical, one of them is kept.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        F.expr("every(kept) AS all_stay"), F.expr("any(kept) AS some_stay")
    )
    dropped_ids, metrics = materialize_with_metrics(
        decisions_by_id.filter("NOT all_stay"),
        "dropped",
        F.expr("any(some_stay) AS has_mixed_ids"),
    )
    row = F.col("row")
    rows = docs.select(F.struct("*").alias("row")).withColumn("id", row[id_column])
    id_matches = F.expr("id <=> doc_id")
    kept_rows = rows.join(dropped_ids, id_matches, "anti")
    if metrics["has_mixed_ids"]:
        ambiguous = rows.join(dropped_ids.filter("some_stay"), id_matches, "semi")
        ambiguous = ambiguous.withColumn(
            "hash", text_hash(row[text_column])
        ).dropDuplicates(["id", "hash"])
        resolved = ambiguous.join(
            decisions.filter("kept"), id_matches & F.expr("hash = text_hash"), "semi"
        )
        kept_rows = kept_rows.unionByName(resolved.drop("hash"))
    return kept_rows.select("row.*")
