"""Helpers for building small synthetic test inputs and comparing results."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beaconry.functions.time import MIN_TIMESTAMP, MAX_TIMESTAMP, utc
from beaconry.plans.inputs import Feed
from beaconry.plans.warehouse import Warehouse
from beaconry.queries.plain_sql import plain_sql
from beaconry.sources.schemas import SCHEMAS

NOON = datetime(2025, 5, 5, 12, tzinfo=UTC)
# An airport and a terrain tile at the default beacon location.
AIRPORT_ROW = {
    "line_no": 1,
    "file_name": "f",
    "name": "Field",
    "lat": "4800.000N",
    "lon": "01000.000E",
    "elev": "300m",
}
TILE = {
    "rid": 1,
    "west": 9.5,
    "north": 48.5,
    "cell_size": 1.0,
    "width": 1,
    "height": 1,
    "cells": [432],
}


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def at(seconds: float = 0, **offset: float) -> datetime:
    return NOON + timedelta(seconds=seconds, **offset)


def beacon(
    ts: datetime, lon: float | None = 10.0, lat: float | None = 48.0, **overrides
) -> dict:
    """Build a position row for a received glider beacon, with realistic defaults."""
    return {
        "ts": ts,
        "receiver_ts": ts.replace(microsecond=0),
        "receiver_time": ts.strftime("%H%M%Sh"),
        "src_call": "FLR000001",
        "dst_call": "OGFLR",
        "receiver": "Alpha",
        "symbol_table": "/",
        "symbol_code": "'",
        "address": 1,
        "address_type": 2,
        "aircraft_type": 1,
        "is_stealth": False,
        "is_notrack": False,
        "course": 90,
        "speed": 50,
        "altitude": 1000,
        "distance": 5000.0,
        "bearing": 10.0,
        "normalized_quality": 20.0,
        "plausibility": 0,
        "location": {"lon": lon, "lat": lat},
    } | overrides


def _make_track(start: datetime, speeds: Iterable[int], **overrides) -> list[dict]:
    return [
        beacon(start + timedelta(seconds=10 * n), speed=speed, **overrides)
        for n, speed in enumerate(speeds)
    ]


def make_takeoff(start: datetime, **overrides) -> list[dict]:
    """Build five beacons, ten seconds apart, with the takeoff at the third."""
    return _make_track(start, [5, 20, 50, 55, 60], **overrides)


def make_landing(start: datetime, **overrides) -> list[dict]:
    return _make_track(start, [60, 50, 15, 10, 5], **overrides)


def station_beacon(ts: datetime, src_call: str = "Alpha", **overrides) -> dict:
    return beacon(
        ts,
        **{
            "src_call": src_call,
            "dst_call": "OGNSDR",
            "receiver": "GLIDERN1",
            "address": None,
        }
        | overrides,
    )


def heartbeat(ts: datetime, **overrides) -> dict:
    return {
        "ts": ts,
        "receiver_ts": ts.replace(microsecond=0),
        "receiver_time": ts.strftime("%H%M%Sh"),
        "src_call": "Alpha",
        "dst_call": "OGNSDR",
        "receiver": "GLIDERN1",
        "version": "1.0",
        "platform": "arm",
        "senders_messages": 1,
    } | overrides


@cache
def arrow_schema(name: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))


def create_input_df(
    spark: SparkSession, name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the schema of the named raw input, filling missing columns with nulls."""
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), arrow_schema(name)))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def deliver(data_dir: Path, name: str, rows: Iterable[Mapping] | pa.Table) -> None:
    """Atomically add a Parquet file to a raw input, so a running stream never reads a partial file."""
    input_dir = data_dir / f"{name}.parquet"
    input_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else pa.Table.from_pylist(list(rows), arrow_schema(name))
    )
    pq.write_table(arrow_table, input_dir / "_draft")
    (input_dir / "_draft").rename(
        input_dir / f"{len(list(input_dir.iterdir())):04d}.parquet"
    )


def append_to_feed(
    warehouse: Warehouse, name: str, rows: Iterable[Mapping] | pa.Table
) -> None:
    """Append rows to a stored feed and to the data directory, which the reference SQL reads."""
    arrow_table = (
        rows
        if isinstance(rows, pa.Table)
        else pa.Table.from_pylist(list(rows), arrow_schema(name))
    )
    deliver(Path(warehouse.data_dir), name, arrow_table)
    Feed(name).deliver(
        warehouse, warehouse.spark.createDataFrame(arrow_table).coalesce(1)
    )


def write_inputs(data_dir: Path, **inputs: Iterable[Mapping] | pa.Table) -> str:
    """Write the given inputs, plus empty files for all others, and return the data directory."""
    for name in SCHEMAS:
        deliver(data_dir, name, inputs.get(name, []))
    return str(data_dir)


def count_written_rows(store: str | Path, name: str) -> int:
    """Count all rows ever written to a table, including superseded ones."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(store, name).rglob("*.parquet")
    )


def read_sample_table(name: str, scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(f"{get_sample_data_dir(scale)}/{name}.parquet")


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over the raw inputs in a data directory."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def _normalize_and_sort(
    data: DataFrame | pa.Table, columns: Iterable[str] = ()
) -> pa.Table:
    """Select columns, cast timestamps to UTC, flatten structs and sort rows, with floating-point sort keys last."""
    data = data.toArrow() if isinstance(data, DataFrame) else data
    selected_columns = {name: data[name] for name in columns or data.column_names}
    utc_type = pa.timestamp("us", "UTC")
    data = pa.table(
        {
            name: v.cast(utc_type) if pa.types.is_timestamp(v.type) else v
            for name, v in selected_columns.items()
        }
    ).flatten()
    sort_keys = sorted(
        (f for f in data.schema if not pa.types.is_nested(f.type)),
        key=lambda f: pa.types.is_floating(f.type),
    )
    return (
        data.sort_by([(key.name, "ascending") for key in sort_keys])
        if sort_keys
        else data
    )


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    return list(
        zip(
            *(
                column.to_pylist()
                for column in _normalize_and_sort(data, columns).columns
            )
        )
    )


def _equality_mask(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_nested(left.type):
        return np.array(
            [a == b for a, b in zip(left.to_pylist(), right.to_pylist())], bool
        )
    if pa.types.is_floating(left.type):
        equal = np.isclose(
            left.to_numpy(),
            right.cast(left.type).to_numpy(),
            rtol=1e-9,
            atol=1e-6,
            equal_nan=True,
        )
    else:
        equal = pc.equal(left, right.cast(left.type)).fill_null(True).to_numpy()
    return equal & (left.is_null().to_numpy() == right.is_null().to_numpy())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match in any order, comparing floats with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    actual_sorted = _normalize_and_sort(actual)
    expected_sorted = _normalize_and_sort(expected, actual.column_names)
    min_rows = min(len(actual_sorted), len(expected_sorted))
    row_matches = np.all(
        [
            _equality_mask(a, b)
            for a, b in zip(
                actual_sorted[:min_rows].columns, expected_sorted[:min_rows].columns
            )
        ],
        axis=0,
    )
    for index in np.flatnonzero(~row_matches)[:1]:
        raise AssertionError(
            f"got\n{actual_sorted.slice(index, 1).to_pylist()}\ninstead of\n{expected_sorted.slice(index, 1).to_pylist()}"
        )
    assert len(actual_sorted) == len(
        expected_sorted
    ), f"{len(actual_sorted)} rows instead of {len(expected_sorted)}"


def assert_matches_sql(
    actual: DataFrame | pa.Table, name: str, data_dir: str | Path
) -> None:
    assert_same_rows(actual, run_sql(plain_sql(name), data_dir))


def group_by_label(pairs: Iterable[tuple]) -> set[frozenset]:
    """Group ``(member, label)`` pairs into sets of members with the same label."""
    groups = defaultdict(set)
    for member, label in pairs:
        groups[label].add(member)
    return set(map(frozenset, groups.values()))


def find_connected_components(edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {}
    for a, b in edges:
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def split_at_cutoffs(arrow_table: pa.Table, *cutoffs: datetime | str) -> list[pa.Table]:
    """Split rows by ``ts`` into half-open ranges: before the first cutoff, between cutoffs, and from the last on."""
    bounds = [MIN_TIMESTAMP, *map(utc, cutoffs), MAX_TIMESTAMP]
    return [
        arrow_table.filter((pc.field("ts") >= start) & (pc.field("ts") < end))
        for start, end in pairwise(bounds)
    ]


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
