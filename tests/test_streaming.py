"""Streams get their input in shuffled pieces, are restarted, and must end as a batch job does."""

import random
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from leafledger.model.layouts import CITATIONS, SPECIMENS
from leafledger.plans.staging.jobs import stage_workbooks
from leafledger.sources.inputs import read_input, stream_input
from leafledger.sources.warehouse import Warehouse
from leafledger.statements import build_statement
from leafledger.streaming import citations, queries, workbooks
from leafledger.streaming.sink import run_available_now
from tests.support.files import filled, build_workbook
from tests.support.tables import (
    timestamp_at,
    count_row_occurrences,
    append_input_file,
    read_records,
    rows,
    run_sql,
    make_sheet_rows,
)


def split_input_records(folder, table, n=3):
    records = read_records(folder, table)
    random.Random(8).shuffle(records)
    return [records[i::n] for i in range(n)]


@pytest.mark.parametrize("stop_after_publishing", [False, True])
@pytest.mark.parametrize(
    ("job", "table"),
    [
        (queries.stream_control_sums, "citation_rows"),
        (queries.stream_daily_review_counts, "specimen_edits"),
        (queries.stream_upsert_specimens, "specimen_edits"),
    ],
)
def test_a_stop_loses_and_repeats_nothing(
    spark, odd_dir, tmp_path, monkeypatch, job, table, stop_after_publishing
):
    def stop(warehouse, draft, publish=Warehouse.publish):
        if stop_after_publishing:
            publish(warehouse, draft)
        raise RuntimeError("made-up stop")

    def run_with(piece):
        append_input_file(tmp_path, table, piece)
        return job(spark, str(tmp_path), str(tmp_path / "store"))

    append_input_file(tmp_path, "specimen_rows", read_records(odd_dir, "specimen_rows"))
    first, second, third = split_input_records(odd_dir, table)
    run_with(first)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up stop"
    ):
        patch.setattr(Warehouse, "publish", stop)
        run_with(second)
    assert count_row_occurrences(run_with(third).toArrow()) == count_row_occurrences(
        run_sql(odd_dir, build_statement(job.__name__))
    )


def test_late_rows_revise_a_verdict(spark, tmp_path, warehouse):
    named = {"species_raw": "Inga vera"}
    lines = make_sheet_rows(
        [named | {"quantity": "2"}, named | {"quantity": "3"}, {"quantity": "5"}, named]
    )
    verdicts = []
    for arrived in ([lines[0], lines[2]], [lines[1]], [lines[3]]):
        append_input_file(tmp_path, "citation_rows", arrived)
        stream = stream_input(spark, str(tmp_path), "citation_rows", batch_bytes=1)
        run_available_now(citations.track_control_sums(stream, warehouse))
        verdicts += rows(
            warehouse.current()[citations.CLOSING_TOTALS], "item_sum", "verdict"
        )
    assert verdicts == [(2.0, "mismatch"), (5.0, "match"), (10.0, "no_total")]


def test_species_ids_are_dense_and_never_change(spark, odd_dir, tmp_path):
    known = {}
    for piece in split_input_records(odd_dir, "specimen_rows"):
        append_input_file(tmp_path, "specimen_rows", piece)
        registry = rows(
            queries.stream_species_registry(
                spark, str(tmp_path), str(tmp_path / "store")
            )
        )
        ids = {row[:4]: row[4] for row in registry}
        assert known.items() < ids.items()
        assert sorted(ids.values()) == list(range(1, len(registry) + 1))
        known = ids

    loaded = {
        (r["source_file"], r["source_row"]): r["loaded_at"]
        for r in read_records(odd_dir, "specimen_rows")
    }
    times = defaultdict(list)
    for row in run_sql(odd_dir, build_statement("taxon_mentions")).to_pylist():
        if row["source"] == "specimens" and row["species"]:
            times[tuple(row["species"])].append(
                loaded[row["source_file"], row["source_row"]]
            )
    found = {
        row[:4]: (row[5], row[6].astimezone(), row[7].astimezone()) for row in registry
    }
    assert found == {
        key: (len(seen), min(seen), max(seen)) for key, seen in times.items()
    }


def test_streamed_workbooks_end_up_staged_as_in_one_batch(spark, tmp_path, warehouse):
    def delivery(path, hour, *names):
        trees = filled(SPECIMENS, *({"species_raw": name} for name in names))
        return (
            path,
            "arboretum",
            timestamp_at(hour),
            build_workbook(trees | filled(CITATIONS)) if names else b"made-up junk",
        )

    for arrived in (
        [
            delivery("2/a.xlsx", 2, "Inga", "Ficus"),
            delivery("1/b.xlsx", 1, "Ceiba"),
            delivery("1/c.xlsx", 1),
        ],
        [delivery("1/a.xlsx", 1, "Outdated"), delivery("1/d.xlsx", 1, "Cedrela")],
        [
            delivery("2/b.xlsx", 2),
            delivery("2/c.xlsx", 2, "Outdated"),
            delivery("3/c.xlsx", 2, "Eugenia"),
        ],
    ):
        append_input_file(tmp_path, "workbooks", arrived)
        files = queries.stream_stage_workbooks(spark, str(tmp_path), warehouse.root)
    assert rows(files) == [
        ("a.xlsx", "2/a.xlsx", 2, 0, 0, 2),
        ("b.xlsx", "2/b.xlsx", 2, 0, 0, 0),
        ("c.xlsx", "3/c.xlsx", 3, 0, 0, 1),
        ("d.xlsx", "1/d.xlsx", 1, 0, 0, 1),
    ]
    streamed = warehouse.current()
    for name, table in stage_workbooks(
        Warehouse(spark), read_input(spark, str(tmp_path), "workbooks")
    ).items():
        assert rows(streamed[name].drop("loaded_at")) == rows(table.drop("loaded_at"))


def test_files_dropped_into_a_folder_are_staged(spark, tmp_path, warehouse):
    (tmp_path / "inbox").mkdir()
    inbox = str(tmp_path / "inbox")
    for name in ("Inga", "Ficus"):
        content = build_workbook(filled(SPECIMENS, {"species_raw": name}))
        (tmp_path / "inbox" / f"{name} 1.xlsx").write_bytes(content)
        run_available_now(
            workbooks.stage_folder(inbox, "arboretum", warehouse, [SPECIMENS])
        )
    staged = rows(
        warehouse.current()["staging_specimens"], "source_file", "species_raw"
    )
    assert staged == [("Ficus 1.xlsx", "Ficus"), ("Inga 1.xlsx", "Inga")]

    (tmp_path / "inbox" / "failed upload.xlsx").touch()
    run_available_now(
        workbooks.stage_folder(inbox, "arboretum", warehouse, [SPECIMENS])
    )
    refused = rows(warehouse.current()["refused_workbooks"], "file_path", "problem")
    assert refused == [(f"file:{inbox}/failed upload.xlsx", "unreadable")]


def test_the_batches_of_a_backlog_rewrite_only_what_they_touch(spark, tmp_path):
    warehouse = Warehouse(spark, bucket_rows=1)
    lines = [{"species_raw": "Inga", "quantity": "2"}, {"quantity": "2"}]
    for arrived in [
        *(make_sheet_rows(lines[:1], name) for name in "abc"),
        make_sheet_rows(lines, "b")[1:],
    ]:
        append_input_file(tmp_path, "citation_rows", arrived)
    stream = stream_input(spark, str(tmp_path), "citation_rows", batch_bytes=1)
    run_available_now(citations.track_control_sums(stream, warehouse))
    assert warehouse.current().number == 4
    for number in (2, 3, 4):
        written = warehouse.release(number).written_since(warehouse.release(number - 1))
        assert written == {citations.CLOSING_TOTALS: 1}
    verdicts = rows(
        warehouse.current()[citations.CLOSING_TOTALS], "source_file", "verdict"
    )
    assert verdicts == [("a", "no_total"), ("b", "match"), ("c", "no_total")]


def test_seen_edits_are_kept_in_rocksdb(spark, odd_dir, warehouse):
    setting = "spark.sql.streaming.stateStore.providerClass"
    queries.stream_daily_review_counts(spark, odd_dir, warehouse.root)
    offsets = Path(warehouse.root, "streams/daily-edits/offsets/0").read_text()
    assert "RocksDBStateStoreProvider" in offsets and "RocksDB" not in spark.conf.get(
        setting
    )
