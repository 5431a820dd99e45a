"""Distribute this package so tasks can import it on executors where it is not installed."""

from __future__ import annotations

from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_lock = Lock()
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Ship the package source to the executors once per SparkContext, unless it was submitted as an archive."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        archive_path = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"{package_dir.name}-{uuid4().hex}.zip",
        )
        archive_path.parent.mkdir(exist_ok=True)
        with ZipFile(archive_path, "w") as archive:
            for source_path in package_dir.rglob("*.py"):
                archive.writestr(
                    source_path.relative_to(package_dir.parent).as_posix(),
                    source_path.read_bytes(),
                )
        sc.addPyFile(str(archive_path))
        _shipped_contexts.add(sc)
