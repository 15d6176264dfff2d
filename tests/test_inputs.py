"""A column missing from an input file must never be silently read as null."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from leafledger.plans.loading.queries import load_specimens
from leafledger.sources.inputs import read_input, stream_input
from leafledger.streaming.sink import run_available_now
from leafledger.streaming.specimens import register_species
from tests.support.tables import append_input_file, make_sheet_rows

TREE_ROWS = make_sheet_rows([{"species_raw": "Inga vera"}])


def append_file_without_column(folder, name, column):
    table_path = folder / f"{name}.parquet"
    pq.write_table(
        pq.read_table(table_path).drop_columns(column), table_path / "part-9.parquet"
    )


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("workbooks", "kind"),
        ("workbooks", "modified_at"),
        ("stored_satellites", "height_m"),
    ]
    + [("stored_satellites", "sample")],
)
def test_rejects_missing_column_but_allows_nulls(spark, tmp_path, name, column):
    append_input_file(tmp_path, name, [{}])
    assert read_input(spark, str(tmp_path), name).count() == 1
    append_file_without_column(tmp_path, name, column)
    for reader in (read_input, stream_input):
        with pytest.raises(PySparkException, match=f"{name} lacks the column {column}"):
            reader(spark, str(tmp_path), name)


def test_validates_schema_of_single_file_table(spark, small_dir, tmp_path):
    table = pq.read_table(f"{small_dir}/gazetteer.parquet")
    assert read_input(spark, small_dir, "gazetteer").count() == len(table)
    pq.write_table(table.drop_columns("name"), tmp_path / "gazetteer.parquet")
    with pytest.raises(PySparkException, match="gazetteer lacks the column name"):
        read_input(spark, str(tmp_path), "gazetteer")


def test_missing_binary_column_fails_on_read(spark, tmp_path):
    append_input_file(tmp_path, "workbooks", [{"content": b"\xff\x00"}])
    assert read_input(spark, str(tmp_path), "workbooks").first().content == b"\xff\x00"
    append_file_without_column(tmp_path, "workbooks", "content")
    with pytest.raises(PySparkException, match="lacks the column content"):
        read_input(spark, str(tmp_path), "workbooks").collect()


def test_batch_and_stream_publish_nothing_on_missing_column(spark, tmp_path, warehouse):
    append_input_file(tmp_path, "specimen_rows", TREE_ROWS)
    stream_df = stream_input(spark, str(tmp_path), "specimen_rows")
    append_file_without_column(tmp_path, "specimen_rows", "species_raw")
    with pytest.raises(PySparkException, match="lacks the column species_raw"):
        load_specimens(spark, str(tmp_path), warehouse.root)
    with pytest.raises(PySparkException, match="lacks the column species_raw"):
        run_available_now(register_species(stream_df, warehouse))
    assert not warehouse.current()
