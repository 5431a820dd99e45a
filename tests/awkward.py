"""Synthetic edge-case rows for the input tables: ties, gaps, nulls and malformed text."""

from __future__ import annotations

import json
import random
from functools import cache

import pyarrow as pa

from tests.support import at, beacon, heartbeat, read_sample_table, station_beacon

_FIRST_ID = 10**9
_STATIONS = ["Alpha", "alpha", "Bravo", "Älpli", "Border", "InHole"]


def _with_random_nulls(row: dict, rng: random.Random) -> dict:
    required = {
        "ts",
        "src_call",
        "dst_call",
        "receiver",
        "receiver_time",
        "symbol_table",
        "symbol_code",
    }
    return {
        key: None if key not in required and rng.random() < 0.05 else value
        for key, value in row.items()
    }


def _random_timestamp(rng: random.Random):
    """Sample from a small set of timestamps clustered around midnight and hour boundaries."""
    return at(
        rng.randrange(-120, 120, 5),
        days=rng.choice([-25, -9, -2, 0, 4]),
        hours=rng.choice([1, 12]),
    )


def positions(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(4000):
        sent_at = _random_timestamp(rng)
        choice = rng.choice
        reception = beacon(
            sent_at + (at(choice([0, 0, 1, 60, 61, 62, 63, 300, 301, -300])) - at()),
            lon=choice([20.0, 20.0, 20.001, 20.004, 20.3, None]),
            lat=choice([10.0, 10.0, 10.0, 10.001]),
            receiver_ts=sent_at,
            src_call=choice(
                [
                    "FLRAAAAA1",
                    "FLRAAAAA1",
                    "ICAAAAAA2",
                    "PAWAAAAA3",
                    "RNDAAAAA4",
                    "rndAAAAA5",
                ]
            ),
            dst_call=choice(
                ["OGFLR", "OGFLR", "OGFLR", "OGNFNT", "OGNTRK", "OGFLR7", "APRS"]
            ),
            receiver=choice(_STATIONS),
            speed=choice(
                [[0, 21, 21, 22], [29, 30, 30, 60, 60]][
                    int(sent_at.timestamp()) // 30 % 2
                ]
            ),
            altitude=choice([1000, 1000, 1250, 1251]),
            course=choice([0, 1, 360, 400, -20]),
            bearing=choice([14.5, 15.5, 164.5, 344.6, 0.0, -230.0]),
            distance=choice([0.0, 10000.0, 25000.0, 200000.0, 200000.5]),
            normalized_quality=choice([-3.5, 10.0, 10.25, 30.0]),
            signal_quality=choice([1.0, 7.5]),
            error=choice([0, 0, 0, 2]),
            plausibility=choice([0, 0, 0, 4]),
            address=choice([0xAAAAA1] * 5 + [0xAAAAA2, 0xAAAAA3]),
            aircraft_type=choice([1] * 6 + [0, 8, 15, 16]),
            is_stealth=choice([False] * 5 + [True]),
            **choice(
                [{}] * 3
                + [
                    {
                        "software_version": 99.5,
                        "hardware_version": choice([1, 2]),
                        "original_address": choice([1, 2]),
                    }
                ]
            ),
        )
        rows += [_with_random_nulls(reception, rng)] * choice([1, 1, 1, 1, 2])
    station_coords = {
        "Border": (21.0, 10.5),
        "InHole": (20.5, 10.5),
        "Bravo": (20.0, 10.0),
    }
    for _ in range(500):
        name = rng.choice(_STATIONS)
        lon, lat = station_coords.get(name, (rng.choice([20.1] * 15 + [20.2]), 10.1))
        fields = {
            "dst_call": rng.choice(["OGNSDR", "OGNSDR", "APRS", "OGNSXR"]),
            "receiver": f"GLIDERN{rng.randrange(2)}",
        }
        note = rng.choice(
            [
                None,
                "antenna: ",
                "antenna: a\nb ",
                "filter: x: y",
                "note: é",
                "note:x",
                " club: c",
            ]
        )
        rows.append(
            station_beacon(
                _random_timestamp(rng), name, lon=lon, lat=lat, unparsed=note, **fields
            )
        )
        rows.append(_with_random_nulls(rows[-1], rng))
    return rows


def statuses(rng: random.Random) -> list[dict]:
    choice = rng.choice
    return [
        _with_random_nulls(
            heartbeat(
                _random_timestamp(rng),
                src_call=choice([*_STATIONS, "RNDstat", "TenLetters"]),
                dst_call=choice(["OGNSDR", "OGNSDR", "APRS", "OGNTRK"]),
                receiver=choice(["GLIDERN1"] * 8 + ["GLIDERN2", "Alpha"]),
                version=choice(["1.9"] * 9 + ["1.10"]),
                platform=choice(["arm"] * 12 + [""]),
                senders_messages=choice([0, 5, 5, 5, 9]),
                cpu_temperature=choice([69.9, 70.0]),
                rf_correction_automatic=choice([-10.0, -10.0, -9.0]),
            ),
            rng,
        )
        for _ in range(1500)
    ]


def uploads(rng: random.Random) -> list[dict]:
    file_names = [
        "Alpha_g5._1sec.csv",
        "Bravo_g.5_12345678901sec.csv",
        "alpha_g1.5_0001700000000sec.csv",
        "Nobody_g1_1sec.csv",
    ]
    file_names += [
        "Alpha_1.0MHz_2.0Msps_1700000000sec.png",
        "Alpha_g1_1sec.csv\n",
        "Al_g1_1sec.csv",
        "Alpha_g٣_1sec.csv",
        "",
        None,
    ]
    contents = [
        None,
        b"",
        b"\r\n\n",
        b"a,b, 1.5 ,d,e,f,-2\r\n,,1e3\n\xff,,.5,,,,7,8",
        b",,1,,,,2\r",
    ]
    return [
        {
            "upload_id": _FIRST_ID + offset,
            "timestamp_upload": at(hours=rng.randrange(0, 96, 6)),
            "ip_address": rng.choice(
                ["192.0.2.1", "192.0.2.1", "192.0.2.1", "192.0.2.2"]
            ),
            "kind": rng.choice(
                ["measurement"] * 5 + ["screenshot", "screenshot", "other"]
            ),
            "file_name": rng.choice(file_names[:3] * 2 + file_names),
            "content": rng.choice(contents),
        }
        for offset in rng.sample(range(300), 300)
    ]


def _build_numbered_rows(
    id_column: str, columns: tuple[str, ...], rows: list[tuple]
) -> list[dict]:
    return [
        {id_column: _FIRST_ID + offset, **dict(zip(columns, row))}
        for offset, row in enumerate(rows)
    ]


def _make_square_ring(west: float, south: float, side: float) -> list[dict]:
    corners = [(0, 0), (side, 0), (side, side), (0, side), (0, 0)]
    return [{"lon": west + x, "lat": south + y} for x, y in corners]


@cache
def awkward_inputs() -> dict[str, list[dict]]:
    rng = random.Random(7)
    ddb_columns = (
        "device_type",
        "device_id",
        "aircraft_model",
        "registration",
        "tracked",
        "identified",
        "aircraft_type",
    )
    airport_columns = ("file_name", "name", "country", "lat", "lon", "elev", "style")
    owner_record = (
        "aaaaa2" + " Jürgen\t".ljust(21) + " " * 42 + "ZZ-ABCD" + "   " + "123.500"
    )
    return {
        "positions": positions(rng),
        "statuses": statuses(rng),
        "uploads": uploads(rng),
        "ddb_import": _build_numbered_rows(
            "line_no",
            ddb_columns,
            [
                ("F", "aaaaa1", "x", "skipped", None, "Y", "1"),
                ("f", "AAAAA1", "Unknown", "ZZ-ABCD", "n", "Y", "0006"),
                ("I", "aaaaa1", "later", "later", "N", "N", "1"),
                ("O", "AAAAA2", "", "D-X1 2", "Y", "Y", "12345"),
                ("I", "AAAAA3", "Towplane", "", "Y", "Y", "2"),
                ("I", "AAAAA4\n", "x", "ZY1", "Y", "Y", "1"),
                ("I", "0", "Balloon", "Y1", "Y", "Y", "6"),
                ("I", "1234567", "x", "x", "Y", "Y", "1"),
            ],
        ),
        "weglide_import": _build_numbered_rows(
            "line_no",
            ("raw",),
            [
                ('{"id": 123456, "name": "number"}',),
                ('{"id": "AAAAA1"} trailing',),
                ('{"id":"AAAAA3","name":"D-1234"},"until":null',),
                ('{"id":"AAAAA4","user":{"id":1,"id":2,"name":"twice"}}',),
                ("{'id': 'AAAAA1'}",),
                ('[{"id": "AAAAA1"}]',),
                (
                    ' {"id": "aaaaa1", "name": "ZZ-ABCD", "aircraft": "text", "until": "2025-02-30T00:00:00Z"} ',
                ),
                (
                    json.dumps(
                        {
                            "id": "AAAAA2",
                            "user": {"name": 'a, "b"\n'},
                            "until": "2025-01-01T00:30:00+05:45",
                        }
                    ),
                ),
            ],
        ),
        "flarmnet_import": _build_numbered_rows(
            "line_no", ("raw",), [(owner_record.encode("latin-1").hex(),), ("zz" * 86,)]
        ),
        "access_log": _build_numbered_rows(
            "line_no",
            ("raw",),
            [
                (
                    '{"time_local":"31/Apr/2025:00:00:00 +0000","http_referer":"var-sel_sender=&var-sel_sender=AB1c"}',
                ),
                (
                    '{"time_local":"01/may/2025:00:00:00 +0000","http_referer":"var-sel_airport=Bad%20T-1ö"}',
                ),
                (
                    '{"time_local":"01/May/2025:00:30:00 +0545","http_referer":"var-sel_country=ZZ"}',
                ),
                ('{"time_local":"01/May/2025:00:30:00 +0000"}{"time_local":"-"}',),
                (
                    '{"time_local":"01/May/2025:00:30:00 +0000","http_referer":"var-sel_country=ZY"},"x":1',
                ),
                ("[]",),
            ],
        ),
        "openaip_import": _build_numbered_rows(
            "line_no",
            airport_columns,
            [
                ("a.cup", "First of two", "ZZ", "1000.000N", "02000.000E", "181m", "2"),
                (
                    "a.cup",
                    "Second of two",
                    "ZZ",
                    "1000.000N",
                    "02000.000E",
                    "300m",
                    None,
                ),
                ("b.cup", "First of two", "ZZ", "1000.000N", "02000.000E", "181m", "2"),
                ("b.cup", None, None, "0000.000S", "00000.000W", "-0.5m", "0007"),
                ("b.cup", "Feet", "ZZ", "1000.000N", "02018.000E", "900ft", "2"),
            ],
        ),
        "resource_rows": _build_numbered_rows(
            "row_no",
            ("file_name", "cells"),
            [
                ("flarm_expiry.csv", ["99.50", "2025-02-30", "2026-01-01"]),
                ("flarm_expiry.csv", ["099.5", "2025-01-01", "9999-12-31"]),
                ("flarm_expiry.csv", ["99.5", "2025-01-01", "2025-01-02"]),
                ("flarm_hardware.csv", []),
                ("iso2_icao24bit.csv", ["zz", None, "0", "ffffff"]),
                ("iso2_icao24bit.csv", ["ZY", None, "FFFFFF", "0"]),
                ("iso2_registration_regex.csv", ["ZX", "ZZ-(", None, *[None] * 16]),
                (
                    "iso2_registration_regex.csv",
                    ["ZZ", r"Z?Y1|ZZ\-[A-Z]{4}", None, *[""] * 16],
                ),
            ],
        ),
        "boundaries": _build_numbered_rows(
            "gid",
            ("layer", "code", "geom"),
            [
                (
                    "country",
                    "ZZ",
                    [
                        [
                            _make_square_ring(19, 9, 2),
                            _make_square_ring(20.25, 10.25, 0.5),
                        ]
                    ],
                ),
                (
                    "country",
                    "-99",
                    [
                        [_make_square_ring(21, 9, 2)],
                        [_make_square_ring(20.375, 10.375, 0.25)],
                    ],
                ),
                (
                    "timezone",
                    "Corner",
                    [[_make_square_ring(20, 10, 1)], [_make_square_ring(-1, -1, 1)]],
                ),
                ("country", "ZY", [[_make_square_ring(19, 9, 5)], []]),
                (
                    "country",
                    "ZX",
                    [
                        [
                            [
                                *_make_square_ring(19, 9, 5)[:2],
                                None,
                                *_make_square_ring(19, 9, 5)[3:],
                            ]
                        ]
                    ],
                ),
                ("country", "ZW", [[_make_square_ring(19, 9, 5), []]]),
            ],
        ),
        "elevations": _build_numbered_rows(
            "rid",
            ("west", "north", "cell_size", "width", "height", "cells"),
            [
                (19.0, 11.0, 0.0, 5, 5, [1]),
                (19.999, 10.002, 0.001, 2, 3, [1, 2, 3, -32768, None]),
                (19.9, 10.1, 0.1, 4, 2, [10, 20, 30, 40, 50, 60, 70, 80]),
            ],
        ),
    }


@cache
def mixed(table_name: str) -> pa.Table:
    """Return the smallest sample of an input table with its edge-case rows appended."""
    sample = read_sample_table(table_name)
    return pa.concat_tables(
        [
            sample,
            pa.Table.from_pylist(awkward_inputs().get(table_name, []), sample.schema),
        ]
    )
