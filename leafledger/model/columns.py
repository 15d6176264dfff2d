"""Column types and column groups shared across tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()
BINARY = BinaryType()

SHEET_COLUMNS = ("source_file", "source_sheet")
# A row's position in its source workbook. It serves as both the row's key and its sort order.
POSITION_COLUMNS = (*SHEET_COLUMNS, "source_row")
# A bryophyte workbook has a single sheet, so its position omits the sheet column.
BRYOPHYTE_POSITION_COLUMNS = ("source_file", "source_row")
# Lineage columns that record the source position in fact tables.
ORIGIN_COLUMNS = ("origin_file", "origin_sheet", "origin_row")

SPECIES_KEY = ("genus", "epithet", "infraspecific", "author")


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )
