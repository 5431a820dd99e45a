"""Tests that JSON arrays parse to the same elements regardless of input split and block boundaries."""

from __future__ import annotations

import gzip
import json
import random

import pytest

from beaconry.plans import catalog
from beaconry.plans.json_downloads import import_json_downloads
from beaconry.sources.json_arrays import MalformedDownloadError, read_json_array
from tests.support import configured, to_sorted_tuples

# Synthetic strings that could be mistaken for record boundaries.
EDGE_CASE_STRINGS = [
    '"',
    "\\",
    '\\"',
    "\\\\",
    ",",
    "],[",
    '"},{"',
    '"features":[',
    "ä€𝄞",
    "\n",
    " ",
]
SQUARE = {"type": "Polygon", "coordinates": [[[0, 0], [1, 0], [1, 1], [0, 0]]]}


def random_value(rng: random.Random, depth: int = 0):
    text = "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(5)))
    children = [random_value(rng, depth + 1) for _ in range(rng.randrange(4 - depth))]
    nested = [
        children,
        {f"{text}{i}": child for i, child in enumerate(children)},
        {"features": children},
    ]
    return rng.choice([text, text, None, -1.5, *nested])


@pytest.mark.parametrize("member", [None, "features"])
def test_parses_elements_across_split_boundaries(spark, tmp_path, member):
    rng = random.Random(3)
    arrays = [[random_value(rng) for _ in range(length)] for length in (400, 0, 1, 50)]
    for i, elements in enumerate(arrays):
        header = {
            "name": '"features":[',
            "bbox": [random_value(rng) for _ in range(30)],
            "crs": {"features": [1]},
        }
        document = (
            {**header, member: elements, "after": list(range(40))}
            if member
            else elements
        )
        text = json.dumps(document, indent=i % 2 or None, ensure_ascii=False).encode()
        name, content = (
            (f"{i}.json.gz", gzip.compress(text)) if i == 2 else (f"{i}.json", text)
        )
        (tmp_path / name).write_bytes(content)

    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "997",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        assert (
            spark.read.text(
                str(tmp_path / "0.json"), lineSep=","
            ).rdd.getNumPartitions()
            > 8
        )
        actual = to_sorted_tuples(
            read_json_array(spark, str(tmp_path), member, block_bytes=23)
        )
    expected = [
        (file_no, seq, value)
        for file_no, elements in enumerate(arrays, 1)
        for seq, value in enumerate(elements, 1)
    ]
    assert [(file_no, seq, json.loads(raw)) for file_no, seq, raw in actual] == expected


@pytest.mark.parametrize(
    "text", ["", '[{"a":1},', '[{"a":"]"}', '["]', '{"error":[1]}']
)
def test_rejects_truncated_or_non_array_file(spark, tmp_path, text):
    (tmp_path / "download.json").write_text(text)
    with pytest.raises(MalformedDownloadError):
        read_json_array(spark, str(tmp_path / "download.json"))


def test_import_reports_every_record_and_malformed_file_leaves_tables_unchanged(
    run_at, tmp_path
):
    def run_import(devices: list[dict], boundaries: str):
        (tmp_path / "devices.json").write_text(json.dumps(devices))
        (tmp_path / "boundaries.json").write_text(boundaries)
        return import_json_downloads(
            run_at(), str(tmp_path / "devices.json"), str(tmp_path / "boundaries.json")
        )

    features = [
        {"properties": {"layer": "country", "code": "DE"}, "geometry": SQUARE},
        {"properties": {"tzid": "Europe/Berlin"}, "geometry": SQUARE},
        {"properties": {"ISO_A2_EH": "AT"}, "geometry": None},
    ]
    collection = json.dumps({"type": "FeatureCollection", "features": features})
    report_df = run_import(
        [{"id": "0A", "name": "D-1"}, {"id": "zz"}, {"id": "a", "name": "D-2"}],
        collection,
    )
    assert to_sorted_tuples(
        report_df, "source", "seq", "is_loaded", "registration", "code"
    ) == [
        ("boundaries", 1, True, None, "DE"),
        ("boundaries", 2, True, None, "Europe/Berlin"),
        ("boundaries", 3, False, None, None),
        ("devices", 1, True, "D-1", None),
        ("devices", 2, False, None, None),
        ("devices", 3, False, None, None),
    ]
    with pytest.raises(MalformedDownloadError):
        run_import([{"id": "0B"}], collection[:-1])
    assert to_sorted_tuples(run_at().read(catalog.WEGLIDE), "address") == [(10,)]
    assert to_sorted_tuples(run_at().read(catalog.COUNTRIES), "code", "vertices") == [
        ("DE", 4)
    ]
