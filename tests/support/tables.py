"""Helpers for creating, writing and collecting small test tables."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leafledger.sources.inputs import INPUT_SCHEMAS


def timestamp_at(hours):
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(hours=hours)


def _to_arrow_table(schema, records):
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, schema, records):
    """Create a DataFrame from tuples or dicts, filling omitted columns with null."""
    if isinstance(schema, str):
        schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(schema, records), schema)


def make_sheet_rows(records, source_file="a.xlsx", source_sheet="S"):
    """Add source metadata to each record, numbering the rows from 2."""
    metadata = {
        "source_file": source_file,
        "source_sheet": source_sheet,
        "loaded_at": timestamp_at(0),
    }
    return [
        metadata | {"source_row": row_no} | cells
        for row_no, cells in enumerate(records, 2)
    ]


def append_input_file(folder, name, records):
    """Append records to an input table as a new Parquet part file."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(INPUT_SCHEMAS[name], records), part_path)


def read_records(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def rows(df, *columns):
    """Collect a DataFrame as a sorted list of tuples, nulls first."""
    collected = [
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def apply_to_cells(spark, cells, transform, *columns):
    """Run ``transform`` on a DataFrame with one ``cell`` column and map each cell to its output."""
    result_df = transform(create_df(spark, "cell string", [(cell,) for cell in cells]))
    collected = result_df.select("cell", *columns).collect()
    return {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in collected
    }


def count_row_occurrences(table):
    """Count each distinct row of an Arrow table, rounding doubles to ten significant digits."""

    def round_float(value):
        return float(f"{value:.10g}") if isinstance(value, float) else value

    return Counter(tuple(map(round_float, row.values())) for row in table.to_pylist())


def run_sql(folder, sql):
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUT_SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            if path.exists():
                conn.register(name, pq.read_table(path))
        return conn.sql(sql).to_arrow_table()
