"""Tests for reading inputs in their published file formats, using synthetic files."""

from __future__ import annotations

import json

import numpy as np
import pytest

from beaconry.operators.raster import Raster
from beaconry.sources import geography, lookups, registries
from beaconry.sources.inputs import read_input
from beaconry.sources.schemas import SCHEMAS
from tests.support import configured, table, to_sorted_tuples


@pytest.fixture
def download(spark, tmp_path):
    def write_and_read(name: str, files: dict[str, str | bytes]):
        for path, content in files.items():
            (tmp_path / path).parent.mkdir(exist_ok=True)
            (tmp_path / path).write_bytes(
                content.encode() if isinstance(content, str) else content
            )
        df = read_input(spark, str(tmp_path), name)
        assert df.dtypes == table(spark, SCHEMAS[name], []).dtypes
        return df

    return write_and_read


def test_line_numbers_are_consecutive_across_files_and_splits(spark, download):
    lines = [f"line {n}" for n in range(1, 901)]
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        df = download(
            "access_log",
            {
                "access_log/a.json": "\n".join(lines[:50]),
                "access_log/b.json": "\n".join(lines[50:]),
            },
        )
        assert to_sorted_tuples(df) == list(enumerate(lines, 1))


def test_device_database(download):
    text = """#DEVICE_TYPE,DEVICE_ID,AIRCRAFT_MODEL,REGISTRATION,CN,TRACKED,IDENTIFIED,AIRCRAFT_TYPE
'F','00000A','Duo, long wings','ZZ-ABCD','','Y','N','1'
'I','a','Listed again','ZZ-LATE','X','Y','Y','2'
"""
    assert to_sorted_tuples(
        registries.ddb(download("ddb_import", {"ddb.csv": text}))
    ) == [(10, 2, "Duo, long wings", 1, "ZZ-ABCD", None, False, True)]


def test_aircraft_database_in_windows_1251(download):
    text = 'icao24,registration\n"ff","ZZ-1","","Завод № 1 ""Ёж""","Як-52"\n'
    df = registries.opensky(
        download("opensky_import", {"opensky.csv": text.encode("windows-1251")})
    )
    assert to_sorted_tuples(df) == [(255, "ZZ-1", 'Завод № 1 "Ёж"', "Як-52")]


def test_device_list_as_single_json_array(download):
    records = [
        {"id": "0B", "name": "ZZ-2", "aircraft": {"name": "Ka, 6"}},
        {"id": 12},
        {"id": "b", "name": "later"},
    ]
    df = registries.weglide(
        download("weglide_import", {"weglide.json": json.dumps(records, indent=1)})
    )
    assert to_sorted_tuples(df, "address", "registration", "model") == [
        (11, "ZZ-2", "Ka, 6")
    ]


def test_owner_registry_as_text_lines(download):
    record = ("00000C" + "Jörg".ljust(80)).encode("latin-1").hex()
    df = registries.flarmnet(
        download("flarmnet_import", {"flarmnet.fln": f"00a1b2\r\n{record}\r\n"})
    )
    assert to_sorted_tuples(df, "address", "owner", "radio") == [(12, "Jörg", "")]


def test_airport_files(download):
    header = "name,code,country,lat,lon,elev,style,rwdir,rwlen,rwwidth,freq,desc\n"
    duplicate_line = '"Field, East",,ZZ,3330.000S,07015.000W,12.5m,2,,,,,\n'
    unique_line = '"Other",,ZY,0100.000N,00200.000E,3m,,,,,,\n'
    df = download(
        "openaip_import",
        {
            "airports/a.cup": header + duplicate_line,
            "airports/b.cup": header + ",,,\n" + duplicate_line + unique_line,
        },
    )
    assert to_sorted_tuples(geography.airports(df), "name", "lon", "lat") == [
        ("Field, East", -70.25, -33.5),
        ("Other", 2.0, 1.0),
    ]


def test_lookup_files(download):
    df = download(
        "resource_rows",
        {
            "lookups/receiver_setup.csv": 'the,first,line,is,skipped\nAlpha,"5/8, ""long""",,"",\nShort,x\n',
            "lookups/flarm_hardware.csv": 'hwver,devtype,manufacturer,model\n02,T,"Maker","One"\n',
        },
    )
    assert to_sorted_tuples(lookups.station_equipment(df).drop("row_no")) == [
        ("Alpha", '5/8, "long"', None, "", None)
    ]
    assert to_sorted_tuples(lookups.hardware_models(df), "hwver", "model") == [
        (2, "One")
    ]


def test_geojson(download):
    triangle = [[[0, 0], [2, 0], [0, 1.5], [0, 0]]]
    features = [
        {
            "properties": {"ISO_A2_EH": "ZZ"},
            "geometry": {"type": "Polygon", "coordinates": triangle},
        },
        {
            "properties": {"tzid": "Etc/UTC"},
            "geometry": {"type": "MultiPolygon", "coordinates": [triangle, triangle]},
        },
    ]
    df = download(
        "boundaries", {"boundaries/all.geojson": json.dumps({"features": features})}
    )
    assert to_sorted_tuples(geography.countries(df), "code", "polygons", "lat_max") == [
        ("ZZ", 1, 1.5)
    ]
    assert to_sorted_tuples(geography.timezones(df), "code", "polygons") == [
        ("Etc/UTC", 2)
    ]


def test_hgt_elevation_files(spark, download):
    elevations = np.arange(121 * 121).reshape(121, 121)
    tiles_df = download(
        "elevations",
        {
            "terrain/S02W011.hgt": elevations.astype(">i2").tobytes(),
            "terrain/notes.txt": "x",
        },
    )
    cells = [(0, 0), (120, 120), (100, 99), (7, 110)]
    points_df = table(
        spark,
        "lon double, lat double, wanted int",
        [(-11 + x / 120, -1 - y / 120, int(elevations[y, x])) for y, x in cells],
    )
    assert tiles_df.count() == 4
    assert Raster(tiles_df).sample(points_df, "lon", "lat", "got").filter(
        "got = wanted"
    ).count() == len(cells)
