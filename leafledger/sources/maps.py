"""Garden maps as a Spark source: polygon shapefiles in degrees of longitude and latitude."""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leafledger.sources import shp

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(shp)


def read_map_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``file_path`` and ``content`` of a folder's .shp and .dbf files."""
    files = spark.read.load(
        folder,
        format="binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter="*.{shp,dbf,SHP,DBF}",
    )
    return files.selectExpr("path AS file_path", "content")


def map_name() -> Column:
    """Derive the name shared by a map's files by stripping the extension from ``file_path``."""
    return F.regexp_replace("file_path", r"\.\w+\z", "").alias("map_name")


def unpack_maps(files: DataFrame) -> DataFrame:
    """Parse maps into one row per shape: ``map_name``, ``shape_no``, ``attributes`` and ``rings``.

    A map that is corrupt or missing a file yields a single row with a null ``shape_no``. Points,
    lines and empty shapes have no rings.
    """
    content_columns = (
        F.expr(
            f"max(if(endswith(lower(file_path), '.{extension}'), content, NULL)) AS {extension}"
        )
        for extension in ("shp", "dbf")
    )
    maps = files.groupBy(map_name()).agg(*content_columns)
    return maps.mapInArrow(
        shp.unpack_batches, from_arrow_schema(pa.schema(shp.SHAPE_TYPE))
    )
