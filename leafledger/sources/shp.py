"""Executor-side parser for polygon shapefiles, following the ESRI and dBASE specifications.

This module imports nothing from the package, so it can be pickled by value for executors.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise

import pyarrow as pa

Ring = list[tuple[float, float]]

_POINT_TYPE = pa.struct({"x": pa.float64(), "y": pa.float64()})
SHAPE_TYPE = pa.struct(
    {
        "map_name": pa.string(),
        "shape_no": pa.int32(),
        "attributes": pa.map_(pa.string(), pa.string()),
        "rings": pa.list_(pa.list_(_POINT_TYPE)),
    }
)

_FILE_CODE = 9994
_HEADER_BYTES = 100
# Polygon, PolygonZ and PolygonM, whose records start with the same layout.
_POLYGON_TYPES = (5, 15, 25)


def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse (``map_name``, ``shp``, ``dbf``) rows into shapes. A corrupt map yields nulls."""
    for batch in batches:
        for map_name, shp, dbf in zip(
            *(column.to_pylist() for column in batch.columns), strict=True
        ):
            try:
                records = enumerate(
                    zip(
                        _read_attributes(dbf or b""),
                        _read_polygons(shp or b""),
                        strict=True,
                    ),
                    1,
                )
                shapes = [
                    (map_name, n, attrs, rings)
                    for n, (attrs, rings) in records
                    if attrs
                ]
            except (struct.error, ValueError):
                shapes = [(map_name, None, None, None)]
            yield pa.RecordBatch.from_struct_array(pa.array(shapes, SHAPE_TYPE))


def _read_polygons(shp: bytes) -> Iterator[list[Ring]]:
    """Yield the rings of each record, or an empty list for a non-polygon shape."""
    if struct.unpack_from(">i", shp) != (_FILE_CODE,):
        raise ValueError("Not a shapefile.")
    offset = _HEADER_BYTES
    while offset < len(shp):
        (n_words,) = struct.unpack_from(">I", shp, offset + 4)
        record = shp[offset + 8 : offset + 8 + 2 * n_words]
        offset += 8 + 2 * n_words
        if struct.unpack_from("<i", record)[0] not in _POLYGON_TYPES:
            yield []
            continue
        n_rings, n_points = struct.unpack_from("<2I", record, 36)
        ring_starts = struct.unpack_from(f"<{n_rings}I", record, 44)
        coordinates = struct.unpack_from(f"<{2 * n_points}d", record, 44 + 4 * n_rings)
        points = list(zip(coordinates[::2], coordinates[1::2], strict=True))
        yield [points[start:end] for start, end in pairwise((*ring_starts, n_points))]


def _read_attributes(dbf: bytes) -> Iterator[dict[str, str]]:
    """Yield each record's fields by uppercase name, or an empty dict for a deleted record."""
    n_records, header_size, record_size = struct.unpack_from("<IHH", dbf, 4)
    fields = [
        struct.unpack_from("<11s5xB", dbf, offset)
        for offset in range(32, header_size - 32, 32)
    ]
    names = [_decode_text(name.split(b"\0")[0]).upper() for name, _ in fields]
    spans = list(pairwise(accumulate((width for _, width in fields), initial=1)))
    for index in range(n_records):
        (record,) = struct.unpack_from(
            f"{record_size}s", dbf, header_size + index * record_size
        )
        values = [_decode_text(record[start:end]) for start, end in spans]
        yield {} if record.startswith(b"*") else dict(zip(names, values, strict=True))


def _decode_text(raw: bytes) -> str:
    try:
        return raw.decode("utf-8").strip()
    except UnicodeDecodeError:
        return raw.decode("latin-1").strip()
