"""Tests for WARC reading and writing. All archives, including the corrupt ones, are synthetic."""

import gzip
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

from leafledger.llm.warc import (
    normalize_archives,
    read_index,
    read_records,
    write_archives,
)
from tests.llm.corpus import LONG_TEXT
from tests.support.tables import create_df, rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"


def build_warc_record(n, block):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n urn:{n}\r\n"
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


BLOCKS = [
    b"",
    RECORD_LIKE_PAYLOAD.encode(),
    gzip.compress(b"inner"),
    LONG_TEXT.encode(),
]
RECORDS = [build_warc_record(n, block) for n, block in enumerate(BLOCKS)]


def normalize_files(spark, folder, files):
    source_dir = folder / "in [100%] é"
    source_dir.mkdir(exist_ok=True)
    for name, content in files.items():
        (source_dir / f"{name}.warc.gz").write_bytes(content)
    report = normalize_archives(spark, str(source_dir), f"{folder}/out").collect()
    return {Path(entry.source).name.partition(".")[0]: entry for entry in report}


def test_each_record_becomes_an_independent_gzip_member(spark, tmp_path):
    uncompressed = b"".join(RECORDS)
    split_mid_record = gzip.compress(uncompressed[:99]) + gzip.compress(
        uncompressed[99:]
    )
    report = normalize_files(
        spark, tmp_path, {"one": gzip.compress(uncompressed), "two": split_mid_record}
    )
    index = read_index(spark, f"{tmp_path}/out")
    for entry in report.values():
        content = Path(entry.archive).read_bytes()
        byte_ranges = rows(
            index.filter(index.archive == entry.archive), "offset", "length"
        )
        assert [
            gzip.decompress(content[offset : offset + length])
            for offset, length in byte_ranges
        ] == RECORDS
        assert (gzip.decompress(content), entry.n_records, entry.problem) == (
            uncompressed,
            4,
            None,
        )
    assert rows(read_records(index.filter("url = 'urn:1'")), "payload") == 2 * [
        (BLOCKS[1],)
    ]


def test_normalization_is_idempotent(spark, tmp_path):
    def run():
        normalize_files(spark, tmp_path, {"one": gzip.compress(RECORDS[1])})
        return {path: path.read_bytes() for path in (tmp_path / "out").iterdir()}

    assert run() == run()


def test_corrupt_file_is_reported_and_complete_records_are_kept(spark, tmp_path):
    files = {
        "truncated": gzip.compress(b"".join(RECORDS))[:-500],
        "foreign": gzip.compress(RECORDS[0] + b"<html>"),
        "lengthless": gzip.compress(RECORDS[0] + b"WARC/1.0\r\n\r\n"),
        "plain": RECORDS[0],
    }
    report = normalize_files(spark, tmp_path, files)
    assert all(entry.problem for entry in report.values())
    assert [report[name].n_records for name in files] == [3, 1, 1, 0]
    assert read_records(read_index(spark, f"{tmp_path}/out")).count() == 5


def test_pages_round_trip_with_duplicates_as_revisits_of_smallest_id(
    spark, like_a_cluster, tmp_path
):
    records = [
        (n, f"https://a.example/{n}", RECORD_LIKE_PAYLOAD) for n in range(300, 2, -1)
    ]
    records += [
        (None, None, RECORD_LIKE_PAYLOAD),
        (0, "x\r\nWARC-Type: y", None),
        (1, "", ""),
    ]
    records += 2 * [(2, "long", LONG_TEXT)]
    pages = create_df(spark, PAGE_SCHEMA, records).selectExpr(
        "*", "1 AS own", "2 AS sha256"
    )
    write_archives(pages, f"{tmp_path}/in", min_revisit_bytes=1)
    normalize_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    actual = read_records(read_index(spark, f"{tmp_path}/out")).collect()
    assert len(actual) == len(records)

    actual = {record.fields.get("warc-page-id", "None"): record for record in actual}
    for page_id, _, html in records:
        fields = actual[str(page_id)].fields
        payload = (html or "").encode()
        is_response = page_id in (0, 1, 2, 3)
        assert fields["warc-type"] == ("response" if is_response else "revisit")
        assert actual[str(page_id)].payload == (payload if is_response else b"")
        assert (
            fields["warc-payload-digest"]
            == f"sha1:{b32encode(sha1(payload).digest()).decode()}"
        )
        assert (
            is_response
            or fields["warc-refers-to"] == actual["3"].fields["warc-record-id"]
        )
