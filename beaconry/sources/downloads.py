"""Read inputs in their published file formats. Each reader returns a DataFrame with the input's declared schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from beaconry.functions.text import extract_group, quote
from beaconry.operators.relational import evaluate_once
from beaconry.operators.sequences import running_total
from beaconry.sources import schemas
from beaconry.sources.json_arrays import read_json_array

TILE_CELLS = 100


def _add_row_numbers(df: DataFrame, output_col: str = "line_no") -> DataFrame:
    """Add consecutive 1-based row numbers across all files of a scan, regardless of how the files were split."""
    with_metadata_df = df.selectExpr(
        "*",
        "_metadata.file_name",
        "struct(_metadata.file_path, _metadata.file_block_start) AS block",
        "monotonically_increasing_id() AS place",
    )
    numbered_df = running_total(with_metadata_df, [], "block", ["place"])
    return numbered_df.selectExpr(f"running AS {output_col}", "file_name", *df.columns)


def _read_csv(
    spark: SparkSession,
    path: str,
    fields: tuple[str, ...],
    quote_mark: str = '"',
    **options: str,
) -> DataFrame:
    reader = spark.read.schema(schemas.build_string_schema(fields))
    return _add_row_numbers(
        reader.csv(path, header=True, quote=quote_mark, escape=quote_mark, **options)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return _add_row_numbers(spark.read.text(path)).selectExpr("line_no", "value AS raw")


def read_ddb_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the device database CSV, which uses single-quoted fields."""
    return _read_csv(spark, path, schemas.DDB_FIELDS, quote_mark="'").drop("file_name")


def read_opensky_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the OpenSky aircraft database. Spark lacks windows-1251 support, so read it as Latin-1 and transcode."""
    high_bytes = bytes(range(128, 256))
    latin1_chars = quote(high_bytes.decode("latin-1"))
    cp1251_chars = quote(high_bytes.decode("windows-1251", "replace"))
    df = _read_csv(spark, path, schemas.OPENSKY_FIELDS, encoding="ISO-8859-1")
    return df.selectExpr(
        "line_no",
        *(
            f"translate({f}, {latin1_chars}, {cp1251_chars}) AS {f}"
            for f in schemas.OPENSKY_FIELDS
        ),
    )


def read_weglide_json(spark: SparkSession, path: str) -> DataFrame:
    """Read the WeGlide device list, which is published as a single JSON array."""
    return read_json_array(spark, path).selectExpr(
        "shiftleft(file_no - 1, 32) + seq AS line_no", "raw"
    )


def read_airport_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of waypoint files in CUP format."""
    return _read_csv(spark, path, schemas.AIRPORT_FIELDS)


def read_lookup_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of small CSV files with varying column counts. Empty cells are null unless quoted."""
    cell_pattern = quote(r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*)')
    unquote_expr = """IF(rlike(cell, '^".*"$'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), nullif(cell, ''))"""
    lines_df = _add_row_numbers(spark.read.text(path), "row_no")
    headers_df = lines_df.groupBy("file_name").min("row_no").toDF("file_name", "row_no")
    return (
        lines_df.join(headers_df, ["file_name", "row_no"], "anti")
        .filter("value <> ''")
        .selectExpr(
            "row_no",
            "file_name",
            f"transform(regexp_extract_all(',' || value, {cell_pattern}), cell -> {unquote_expr}) AS cells",
        )
    )


def read_geojson(spark: SparkSession, path: str) -> DataFrame:
    """Read GeoJSON feature collections, assigning each feature a ``gid``.

    The ``layer`` and ``code`` properties are used when present. Otherwise, a feature with a
    ``tzid`` is a time zone, and any other feature is a country identified by ``ISO_A2_EH``.
    """
    schema = """properties struct<layer: string, code: string, ISO_A2_EH: string, tzid: string>,
        geometry struct<type: string, coordinates: string>"""
    polygons_expr = """from_json(
        CASE geometry.type WHEN 'MultiPolygon' THEN geometry.coordinates
            WHEN 'Polygon' THEN '[' || geometry.coordinates || ']' END,
        'array<array<array<array<double>>>>')"""
    vertices_expr = "transform(ring, vertex -> named_struct('lon', get(vertex, 0), 'lat', get(vertex, 1)))"
    return (
        read_json_array(spark, path, member="features")
        .selectExpr("*", evaluate_once(feature=f"from_json(raw, {quote(schema)})"))
        .selectExpr("shiftleft(file_no - 1, 32) + seq AS gid", "feature.*")
        .selectExpr(
            "gid",
            "coalesce(properties.layer, IF(properties.tzid IS NULL, 'country', 'timezone')) AS layer",
            "coalesce(properties.code, properties.tzid, properties.ISO_A2_EH) AS code",
            f"transform({polygons_expr}, polygon -> transform(polygon, ring -> {vertices_expr})) AS geom",
        )
    )


def read_height_files(spark: SparkSession, path: str) -> DataFrame:
    """Read SRTM files such as ``N47E011.hgt`` into tiles. Each holds a 1x1 degree grid of big-endian elevations in metres."""
    name_pattern = r"([NS])([0-9]{2})([EW])([0-9]{3})\.hgt"
    north_south, lat, east_west, lon = (
        extract_group("_metadata.file_name", name_pattern, group)
        for group in range(1, 5)
    )
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .filter(f"{lat} <> ''")
        .selectExpr(
            f"IF({east_west} = 'W', -1, 1) * int({lon}) AS lon",
            f"IF({north_south} = 'S', -1, 1) * int({lat}) AS lat",
            "content",
        )
    )
    tile_size = TILE_CELLS
    field_types = [
        pa.int64(),
        pa.float64(),
        pa.float64(),
        pa.float64(),
        pa.int32(),
        pa.int32(),
        pa.list_(pa.int16()),
    ]
    tile_schema = pa.schema(
        zip(
            ["rid", "west", "north", "cell_size", "width", "height", "cells"],
            field_types,
        )
    )

    def split_into_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            grid_size = isqrt(len(file["content"]) // 2)
            elevations = (
                np.frombuffer(file["content"], ">i2")
                .astype(np.int16)
                .reshape(grid_size, grid_size)
            )
            # Samples lie on the grid lines, so each sample is the midpoint of its cell.
            cell_size = 1 / (grid_size - 1)
            first_rid = ((file["lat"] + 90) * 360 + file["lon"] + 180) << 32
            tiles = []
            for top in range(0, grid_size, tile_size):
                for left in range(0, grid_size, tile_size):
                    cells = elevations[top : top + tile_size, left : left + tile_size]
                    west = file["lon"] + (left - 0.5) * cell_size
                    north = file["lat"] + 1 - (top - 0.5) * cell_size
                    tiles.append(
                        (
                            first_rid + len(tiles),
                            west,
                            north,
                            cell_size,
                            *cells.shape[::-1],
                            cells.ravel(),
                        )
                    )
            yield pa.record_batch(
                [list(column) for column in zip(*tiles)], schema=tile_schema
            )

    return files_df.mapInArrow(split_into_tiles, schemas.SCHEMAS["elevations"])


# Fallback path and reader for each input, used when it is not available as Parquet.
DOWNLOADS: dict[str, tuple[str, Callable[[SparkSession, str], DataFrame]]] = {
    "ddb_import": ("ddb.csv", read_ddb_csv),
    "opensky_import": ("opensky.csv", read_opensky_csv),
    "weglide_import": ("weglide.json", read_weglide_json),
    "flarmnet_import": ("flarmnet.fln", read_lines),
    "openaip_import": ("airports", read_airport_files),
    "resource_rows": ("lookups", read_lookup_files),
    "boundaries": ("boundaries", read_geojson),
    "elevations": ("terrain", read_height_files),
    "access_log": ("access_log", read_lines),
}
