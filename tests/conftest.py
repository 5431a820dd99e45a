from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, SparkSession

from beaconry.plans.warehouse import Warehouse
from beaconry.session import open_session
from beaconry.storage.files import Folder


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        # Use a large, fractional UTC offset to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "Australia/Adelaide",
    }
    session = open_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def data_dir(tmp_path) -> Path:
    return tmp_path / "in"


@pytest.fixture
def run_at(spark, data_dir, tmp_path) -> Callable[..., Warehouse]:
    """Return a warehouse factory that reuses the same storage directory across runs."""
    return partial(Warehouse, spark, data_dir, tmp_path / "store")


@pytest.fixture
def fail_once(monkeypatch) -> Callable[[str], None]:
    """Return a function that makes a table's next write fail after writing its files but before committing them."""
    tables_to_fail = set()
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        table = folder.path.rpartition("/")[2]
        if table in tables_to_fail:
            tables_to_fail.remove(table)
            raise OSError("simulated crash")
        original_publish(folder, name, text)

    monkeypatch.setattr(Folder, "publish_text", publish_or_fail)
    return tables_to_fail.add


@pytest.fixture
def watch_reads(monkeypatch) -> Callable[[], Mapping[str, set[str]]]:
    """Return a function that starts recording which period partitions are read from each table."""
    partitions_read = defaultdict(set)
    original_read = DataFrameReader.parquet

    def read_and_record(reader: DataFrameReader, *paths: str, **options):
        for table, period in re.findall(
            r"(\w+)/data-\w+/period=(\S+)", " ".join(paths)
        ):
            partitions_read[table].add(period)
        return original_read(reader, *paths, **options)

    def start_recording() -> Mapping[str, set[str]]:
        monkeypatch.setattr(DataFrameReader, "parquet", read_and_record)
        partitions_read.clear()
        return partitions_read

    return start_recording
