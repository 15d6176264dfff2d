"""Write pages as WARC, make whole-file gzip archives seekable, and read records by their index.

A WARC file compressed as a single gzip stream is not splittable: one task must read it from the
start. `normalize_archives` rewrites it with one gzip member per record and an offset index. The
result is still a valid ``.warc.gz``, but supports random access and parallel reads.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leafledger.frames import as_column, with_expressions
from leafledger.llm import warc_files
from leafledger.llm.columns import text_or_empty
from leafledger.operators.joins import lookup
from leafledger.runtime import escape_glob_path, materialize, choose_task_count
from leafledger.sources.folders import resolve_filesystem

_INDEX_SCHEMA = """archive string, offset bigint, length bigint,
            record_id string, record_type string, url string"""
_INDEX_SUFFIX = ".index.jsonl"
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(["source", "archive", "index"], pa.string())
    | {"n_records": pa.int64(), "problem": pa.string()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)
# Size of the archive chunks assigned to tasks, and the target size of each output batch.
_READ_CHUNK_BYTES = 1 << 20
# Approximate ratio of archive size to index size.
_ARCHIVE_TO_INDEX_RATIO = 10
# The base32 alphabets used by Spark's `conv` and by RFC 4648.
_SPARK_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """Return the base32 SHA-1 digest used in WARC files. Each 40 bits encode to eight digits."""
    hex_chunks = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base32_chunks = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(
        F.array_join(base32_chunks, ""), _SPARK_BASE32_DIGITS, _BASE32_DIGITS
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per row to a new folder, as one whole-file gzip stream per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response and the others as revisit records without a payload. Only digests are
    grouped; pages are not shuffled as long as the list of duplicate payloads can be broadcast.

    The id is stored in the ``WARC-Page-ID`` field, which is omitted for a null id. Null ids sort
    last when choosing the original. Null html becomes an empty payload, long html is not truncated,
    and a null url becomes ``about:blank``. Rows that match on all three columns produce identical
    records. Empty input produces an archive with no records. No other columns are read.
    """
    pages = pages.select(
        as_column(id_column), as_column(url_column), text_or_empty(html_column)
    )
    pages = with_expressions(
        pages.toDF("page_id", "url", "html"),
        url=r"replace(replace(coalesce(url, 'about:blank'), '\r', '%0D'), '\n', '%0A')",
        sha256="sha2(html, 256)",
    )
    pages = with_expressions(
        pages, own="struct(page_id IS NULL AS no_id, page_id, url)"
    )
    pages_by_digest = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy(
        "sha256"
    )
    originals_df = pages_by_digest.agg(
        F.min("own").alias("original"), F.count("*").alias("n")
    )
    pages = lookup(pages, originals_df.where("n > 1").drop("n"), ["sha256"], ["own"])
    pages.select(_format_record(captured_at)).write.text(
        folder, compression="gzip", lineSep=warc_files.RECORD_END.decode()
    )


def _format_record(captured_at: str) -> Column:
    """Serialize a page as a WARC record, excluding the trailing record separator."""
    is_revisit = F.expr("coalesce(original <> own, false)")

    def when_revisit(value: Column) -> Column:
        return F.when(is_revisit, value)

    def build_record_id(page_key_column: str) -> Column:
        """Derive a name-based UUID, so that a retried task writes the same records."""
        digest = F.md5(F.concat(F.to_json(page_key_column), "sha256"))
        uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
        return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")

    http_header = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.octet_length("html"),
    )
    block = F.when(is_revisit, http_header).otherwise(F.concat(http_header, "html"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("own"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("url"),
        "WARC-Page-ID": F.col("page_id").cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), sha1_base32(F.col("html"))),
        "WARC-Profile": when_revisit(
            F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
        ),
        "WARC-Refers-To": when_revisit(build_record_id("original")),
        "WARC-Refers-To-Target-URI": when_revisit(F.col("original.url")),
        "WARC-Refers-To-Date": when_revisit(F.lit(captured_at)),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(block).cast("string"),
    }
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit(""), block)


def normalize_archives(
    spark: SparkSession, folder: str, target: str, level: int = 4
) -> DataFrame:
    """Rewrite every ``.gz`` file under a folder, recursively, to ``target`` with a sidecar index.

    Record bytes are preserved, whether a file has one gzip member, one per record or any mixture.
    Files are streamed in parallel on executors, which need PyArrow access to both folders. Output
    names and contents depend only on the source file, so task retries and reruns are idempotent.

    Returns ``source``, ``archive``, ``index``, ``n_records`` and ``problem`` for each file. For a
    corrupt file, the records before the corruption are kept. Spark does not list zero-byte files.
    """
    files_df = spark.read.load(
        escape_glob_path(folder),
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.gz",
    )
    archive_path = F.concat(
        F.lit(f"{target.rstrip('/')}/"), F.md5("path"), F.lit(".warc.gz")
    )
    paths_df = files_df.select(
        F.col("path").alias("source"),
        archive_path.alias("archive"),
        F.concat(archive_path, F.lit(_INDEX_SUFFIX)).alias("index"),
    )
    report_df = paths_df.mapInArrow(
        partial(_normalize_files, level=level), from_arrow_schema(_REPORT_SCHEMA)
    )
    return materialize(report_df, "archives")


def _normalize_files(
    batches: Iterable[pa.RecordBatch], level: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        results = [
            paths | warc_files.normalize_file(**paths, level=level)
            for paths in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, _REPORT_SCHEMA)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the record index of normalized archives. Filter it to fetch a subset of the records."""
    return spark.read.json(
        escape_glob_path(folder), _INDEX_SCHEMA, pathGlobFilter=f"*{_INDEX_SUFFIX}"
    )


def read_records(index: DataFrame) -> DataFrame:
    """Seek to each indexed record and return ``archive``, ``offset``, ``fields`` and ``payload``."""
    n_tasks = choose_task_count(index, fan_out=_ARCHIVE_TO_INDEX_RATIO)
    entries_df = index.select("archive", "offset", "length")
    entries_df = entries_df.repartition(
        n_tasks, "archive", F.expr(f"offset div {_READ_CHUNK_BYTES}")
    )
    entries_df = entries_df.sortWithinPartitions("archive", "offset")
    return entries_df.mapInArrow(_fetch_records, from_arrow_schema(_RECORD_SCHEMA))


def _fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for archive, archive_entries in groupby(entries, itemgetter("archive")):
        filesystem, path = resolve_filesystem(archive)
        with filesystem.open_input_file(path) as file:
            for entry in archive_entries:
                member = file.read_at(entry["length"], entry["offset"])
                records.append(entry | warc_files.parse_member(member))
                buffered_bytes += len(member) + len(records[-1]["payload"])
                if buffered_bytes >= _READ_CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
