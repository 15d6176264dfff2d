"""Schemas and readers for the input tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType

from leafledger.frames import create_literal_df, union_by_name
from leafledger.model.columns import BINARY, DOUBLE, LONG, TEXT, TIMESTAMP, schema
from leafledger.model.layouts import (
    BED_INVENTORY,
    BRYOPHYTES,
    CHECKLIST,
    CITATIONS,
    CORE_LAYOUTS,
    SPECIMENS,
)
from leafledger.runtime import BATCH_BYTES, hadoop_path, escape_glob_path

_POSITION_TYPES = {"source_file": TEXT, "source_sheet": TEXT, "source_row": LONG}


def _staged_schema(cell_columns: Sequence[str]) -> StructType:
    return schema(
        **_POSITION_TYPES, **dict.fromkeys(cell_columns, TEXT), loaded_at=TIMESTAMP
    )


INPUT_SCHEMAS = {
    # Delivered xlsx files. Paths are unique; a base name may repeat as a newer version.
    "workbooks": schema(
        file_path=TEXT, kind=TEXT, modified_at=TIMESTAMP, content=BINARY
    ),
    # Staged sheets with raw cell text, unique by source position.
    "bryophyte_rows": _staged_schema(BRYOPHYTES.cells),
    "citation_rows": _staged_schema(CITATIONS.cells),
    "specimen_rows": _staged_schema(SPECIMENS.cells),
    "bed_rows": _staged_schema(BED_INVENTORY.cells),
    "checklist_rows": _staged_schema(CHECKLIST.cells),
    # Later full snapshots of some specimen sheets.
    "resent_specimens": _staged_schema(SPECIMENS.cells),
    # Full specimen rows after each edit. Rows sharing an edit_id are duplicate deliveries.
    "specimen_edits": schema(
        edit_id=LONG,
        **_POSITION_TYPES,
        **dict.fromkeys(SPECIMENS.cells, TEXT),
        edited_at=TIMESTAMP,
        received_at=TIMESTAMP,
    ),
    # Legacy database tables, keyed by (taxon_rank, id), id and (id, subtype) respectively.
    "stored_taxa": schema(
        id=LONG,
        taxon_rank=TEXT,
        id_parent=LONG,
        id_author=LONG,
        name=TEXT,
        infraspecific=TEXT,
    ),
    "stored_occurrences": schema(
        id=LONG,
        id_species=LONG,
        basis_of_record=TEXT,
        origin_file=TEXT,
        origin_sheet=TEXT,
        origin_row=LONG,
        identification_qualifier=TEXT,
    ),
    "stored_satellites": schema(
        id=LONG,
        subtype=TEXT,
        plot=TEXT,
        sample=LONG,
        sector=TEXT,
        registration_number=TEXT,
        height_m=DOUBLE,
    ),
    # Countries, their states, and plots with their coordinates.
    "gazetteer": schema(
        place_id=LONG, kind=TEXT, name=TEXT, country_id=LONG, coordinate=TEXT
    ),
    # Published names; accepted_id references the entry that supersedes a name.
    "name_register": schema(
        name_id=LONG, binomial=TEXT, author=TEXT, family=TEXT, accepted_id=LONG
    ),
}

# The input table that holds the staged rows of each source, in load order.
STAGED_INPUTS = {
    BRYOPHYTES.source: "bryophyte_rows",
    CITATIONS.source: "citation_rows",
    SPECIMENS.source: "specimen_rows",
    BED_INVENTORY.source: "bed_rows",
    CHECKLIST.source: "checklist_rows",
}

# Spark reads a column that is missing from a file as null. Defaulting to these sentinels, which
# never occur in real data, makes missing columns detectable.
_MISSING_COLUMN_SENTINELS = {
    TEXT: "'\U0010ffff absent'",
    LONG: "-9223372036854775807L",
    DOUBLE: "-1.2345678E308D",
    TIMESTAMP: "TIMESTAMP '9999-12-30 01:02:03.456789Z'",
}


def has_input(spark: SparkSession, data_dir: str, name: str) -> bool:
    filesystem, path = hadoop_path(spark, f"{data_dir}/{name}.parquet")
    return filesystem.exists(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema, raising if any file is missing a column.

    The check is eager, except that binary columns may only be checked by the job that reads them.
    """
    return read_inputs(spark, data_dir, name)[0]


def _with_sentinel_default(field: StructField) -> StructField:
    """Default a field to its missing-column sentinel. Binary fields must be read as strings."""
    data_type = TEXT if field.dataType == BINARY else field.dataType
    return StructField(
        field.name,
        data_type,
        metadata={"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS[data_type]},
    )


def _is_missing_expr(field: StructField) -> str:
    return f"{field.name} = {_MISSING_COLUMN_SENTINELS[_with_sentinel_default(field).dataType]}"


def _missing_column_error_expr(name: str, field: StructField) -> str:
    return f"raise_error('A file of {name} lacks the column {field.name}.')"


def _read_with_column_checks(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    name: str,
    fields: Sequence[StructField],
) -> DataFrame:
    read_schema = StructType(
        [_with_sentinel_default(f) if f in fields else f for f in INPUT_SCHEMAS[name]]
    )
    df = reader.schema(read_schema).parquet(path)
    checked_columns = {
        f: F.expr(
            f"if({_is_missing_expr(f)}, {_missing_column_error_expr(name, f)}, {f.name})"
        )
        for f in fields
    }
    return df.withColumns(
        {f.name: column.cast(f.dataType) for f, column in checked_columns.items()}
    )


def _require_columns(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Raise if any file yields a missing-column sentinel. Parquet statistics skip valid files."""
    checks = []
    for name, path in paths.items():
        declared_schema = INPUT_SCHEMAS[name]
        df = spark.read.schema(
            StructType(list(map(_with_sentinel_default, declared_schema)))
        ).parquet(path)
        # Some writers omit timestamp statistics, so scan those columns separately.
        for data_types in ([TIMESTAMP], [TEXT, LONG, DOUBLE]):
            if fields := [
                field for field in declared_schema if field.dataType in data_types
            ]:
                error_cases = (
                    f"WHEN {_is_missing_expr(f)} THEN {_missing_column_error_expr(name, f)}"
                    for f in fields
                )
                invalid_df = df.filter(" OR ".join(map(_is_missing_expr, fields)))
                checks.append(
                    invalid_df.selectExpr(
                        f"CASE {' '.join(error_cases)} END AS refusal"
                    )
                )
    union_by_name(checks).write.format("noop").mode("append").save()


def _is_single_file_with_all_columns(spark: SparkSession, path: str, name: str) -> bool:
    """Return whether a table is a single file whose footer lists every declared column."""
    filesystem, location = hadoop_path(spark, path)
    if not filesystem.isFile(location):
        return False
    parquet = spark._jvm.org.apache.parquet.hadoop
    # Read the footer directly, since Spark's reader would launch a job for it.
    footer = parquet.ParquetFileReader.readFooter(
        spark._jsc.hadoopConfiguration(), location
    )
    return all(
        map(
            footer.getFileMetaData().getSchema().containsField,
            INPUT_SCHEMAS[name].names,
        )
    )


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables as `read_input` does, validating their columns in one pass."""
    paths = {name: escape_glob_path(f"{data_dir}/{name}.parquet") for name in names}
    if unverified_paths := {
        n: path
        for n, path in paths.items()
        if not _is_single_file_with_all_columns(spark, path, n)
    }:
        _require_columns(spark, unverified_paths)
    binary_fields = {
        name: [f for f in INPUT_SCHEMAS[name] if f.dataType == BINARY] for name in names
    }
    return [
        _read_with_column_checks(spark.read, paths[name], name, binary_fields[name])
        for name in names
    ]


def read_staged(
    spark: SparkSession, data_dir: str, *sources: str
) -> dict[str, DataFrame]:
    """Read staged rows by source, defaulting to the three core sources in load order."""
    sources = sources or tuple(layout.source for layout in CORE_LAYOUTS)
    return dict(
        zip(sources, read_inputs(spark, data_dir, *map(STAGED_INPUTS.get, sources)))
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read an input table as a Parquet file stream. The table must already contain a file.

    Each micro-batch reads up to ``batch_bytes``, and at least one file. A file with a missing
    column raises at startup or, if it arrives later, fails the micro-batch that needs the column.
    """
    # A plain path must be a directory; a glob also matches a single-file table.
    path = f"{escape_glob_path(data_dir)}/{{{name}.parquet}}"
    _require_columns(spark, {name: path})
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    return _read_with_column_checks(reader, path, name, INPUT_SCHEMAS[name].fields)


def scan_table(
    spark: SparkSession,
    location: str,
    columns: Sequence[str] = ("*",),
    if_missing: StructType | None = None,
) -> DataFrame:
    """Read any Parquet table with its stored schema. Selecting an unknown column raises.

    With ``if_missing``, a table that does not exist reads as empty with that schema. Every other
    failure still raises, since treating it as an empty table would cause ids to be reused.
    """
    try:
        df = spark.read.parquet(escape_glob_path(location))
    except AnalysisException as error:
        if if_missing is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        df = create_literal_df(spark, [], if_missing)
    return df.select(*columns)
