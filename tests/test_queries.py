"""Tests that each query with a reference SQL implementation returns the same rows as that SQL."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from beaconry.queries.plain_sql import sql_files
from beaconry.sources.schemas import SCHEMAS
from tests.awkward import awkward_inputs
from tests.support import assert_same_rows, deliver, read_sample_table, write_inputs

QUERIES = {
    name: query
    for name, path in sorted(sql_files().items())
    if (
        query := getattr(
            importlib.import_module(f"beaconry.queries.{path.parent.name}"), name, None
        )
    )
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Create an input directory containing the sample tables and the edge-case rows."""
    input_dir = tmp_path_factory.mktemp("inputs")
    for name in SCHEMAS:
        deliver(input_dir, name, read_sample_table(name, "sf0.01"))
    return write_inputs(input_dir, **awkward_inputs())


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield futures for the selected queries, run concurrently because a single query leaves most cores idle."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "other",
    [
        {"key": ["a", "b"], "value": [1.0, 0.0]},
        {"key": ["a", "b"], "value": [1.001, None]},
        {"key": ["a", None], "value": [1.0, None]},
        {"key": ["a"], "value": [1.0]},
    ],
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            pa.table({"key": ["b", "a"], "value": [None, 1.0]}), pa.table(other)
        )
