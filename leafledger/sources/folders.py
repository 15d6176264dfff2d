"""Executor-side filesystem access for listings that Spark's readers cannot provide.

This module imports nothing from the package, so it can be pickled by value for executors.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

ENTRY_TYPE = pa.struct(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for a Hadoop-style URI, treating ``%`` as a literal."""
    scheme, authority = urlsplit(location)[:2]
    path = location.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
    if scheme in ("", "file"):
        return fs.LocalFileSystem(), path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


def list_folders_and_empty_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """List the subfolders and zero-byte files of each folder in ``path``, non-recursively."""
    for batch in batches:
        for folder in batch["path"].to_pylist():
            filesystem, path = resolve_filesystem(folder)
            entries = [
                (f"{folder}/{entry.base_name}", not entry.is_file, entry.mtime)
                for entry in filesystem.get_file_info(fs.FileSelector(path))
                if entry.type == fs.FileType.Directory or entry.size == 0
                # Skip hidden entries, as Spark's readers do.
                if not entry.base_name.startswith(("_", "."))
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(entries, ENTRY_TYPE))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
