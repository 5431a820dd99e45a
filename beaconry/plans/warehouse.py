"""Execution context for a single run against a data directory and a store of derived tables."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from copy import copy
from datetime import UTC, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from beaconry.functions.time import UNBOUNDED_SPAN, Span, utc
from beaconry.operators.relational import union_all
from beaconry.plans.concurrency import run_jobs
from beaconry.plans.inputs import Feed, FeedSnapshot
from beaconry.plans.tables import Input, Rollup, Snapshot, Table
from beaconry.storage.files import Folder
from beaconry.storage.scratch import create_scratch_folder
from beaconry.storage.table import Layout, StoredTable

log = logging.getLogger(__name__)

Job = Callable[[], Any]


class Warehouse:
    """Reads raw inputs from ``data_dir`` and keeps one folder per table under ``store``.

    ``as_of`` is the run timestamp and defaults to now; use a new instance for each run. ``periods``
    overrides the maximum time range per partition for new tables, keyed by table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store: str,
        as_of: datetime | str | None = None,
        periods: Mapping[str, timedelta] | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir)
        self.store = str(store).rstrip("/")
        self.as_of = utc(as_of or datetime.now(UTC))
        self.periods = dict(periods or {})
        # Spans refreshed in this run. Even their open buckets count as up to date until the run ends.
        self.refreshed: dict[Table, list[Span]] = defaultdict(list)
        self._elsewhere: dict[str, str] = {}
        self._given_time = as_of

    def next_run(self) -> Warehouse:
        """Return a warehouse for a new run on the same paths, using the same ``as_of`` if one was given, else now."""
        return Warehouse(
            self.spark, self.data_dir, self.store, self._given_time, self.periods
        )

    def table(self, name: str, layout: Layout | None = None) -> StoredTable:
        path = self._elsewhere.get(name, f"{self.store}/{name}")
        return StoredTable(self.spark, path, layout, self.periods.get(name))

    def stored(self, table: Table | Feed) -> StoredTable:
        return self.table(table.name, table.layout)

    def table_names(self) -> list[str]:
        """Return the names of the tables in the store."""
        return [
            name
            for name in Folder(self.spark, self.store).names("*")
            if self.table(name).exists()
        ]

    def read(self, source: Input, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        """Read a table's stored rows where available, and compute them otherwise. Writes nothing."""
        return source.read(self, span)

    def prepare(self, *sources: Input) -> list[DataFrame]:
        """Like :meth:`read` for several tables, but materialize any missing shared tables in scratch space."""
        reader = copy(self)
        reader._elsewhere = {}

        def plan_scratch_job(table: Table) -> Job | None:
            if not table.shared or self.stored(table).exists():
                return None
            reader._elsewhere[table.name] = create_scratch_folder(self.spark)
            return partial(table.refresh, reader)

        reader._run_with_upstream({}, sources, plan_scratch_job)
        return [reader.read(source) for source in sources]

    def refresh(self, *tables: Table, span: Span = UNBOUNDED_SPAN) -> dict[str, Any]:
        """Refresh tables for a span in dependency order and return the number of rows written per table."""
        return self.run({table: partial(table.refresh, self, span) for table in tables})

    def missing(self, *tables: Table | Feed) -> list[Table | Feed]:
        return [table for table in tables if not self.stored(table).exists()]

    def catch_up(
        self, *tables: Table, also: Mapping[Table, Job] | None = None
    ) -> dict[str, Any]:
        """Incrementally refresh the given tables that are stale, and run the additional jobs in ``also``."""
        snapshot = FeedSnapshot(self)
        jobs = {
            table: partial(table.catch_up, self, snapshot)
            for table in tables
            if table.is_behind(self, snapshot)
        }
        return self.run({**(also or {}), **jobs}, snapshot)

    def run(
        self, jobs: Mapping[Table, Job], snapshot: FeedSnapshot | None = None
    ) -> dict[str, Any]:
        """Run one job per table in dependency order, refreshing upstream tables first.

        Missing shared tables are built. Stored tables are refreshed incrementally where supported, and
        rebuilt if they have no dedicated job. Tables maintained by a stream are skipped.
        """
        snapshot = snapshot or FeedSnapshot(self)

        def plan_refresh_job(table: Table) -> Job | None:
            stored = self.stored(table)
            if stored.owner() or not (table.shared or stored.exists()):
                return None
            if isinstance(table, Snapshot):
                needs_refresh = not stored.exists() or table.is_on_demand(self)
                return (
                    partial(table.refresh, self, on_demand=True)
                    if needs_refresh
                    else None
                )
            # Skip rollups that have only been refreshed for explicit ranges; the caller manages those.
            if isinstance(table, Rollup) and not table.last_caught_up(self):
                return None
            return (
                partial(table.catch_up, self, snapshot)
                if table.is_behind(self, snapshot)
                else None
            )

        jobs = {
            table: job
            for table, job in jobs.items()
            if self.stored(table).owner() is None
        }
        return self._run_with_upstream(jobs, list(jobs), plan_refresh_job)

    def _run_with_upstream(
        self,
        jobs: dict[Table, Job],
        sources: Iterable[Input],
        plan_job: Callable[[Table], Job | None],
    ) -> dict[str, Any]:
        upstream: dict[Input, set[Table]] = {}

        def resolve_dependencies(source: Input) -> set[Table]:
            """Return the tables whose jobs must finish before ``source`` can be read."""
            if source not in upstream:
                if (
                    isinstance(source, Table)
                    and source not in jobs
                    and (job := plan_job(source))
                ):
                    jobs[source] = job
                use_stored = (
                    isinstance(source, Table)
                    and source not in jobs
                    and self.stored(source).exists()
                )
                upstream[source] = (
                    set()
                    if use_stored
                    else set().union(*map(resolve_dependencies, source.inputs))
                )
            return {source} if source in jobs else upstream[source]

        for source in sources:
            resolve_dependencies(source)
        results = run_jobs(
            self.spark,
            {
                table: partial(_run_with_logging, table, job)
                for table, job in jobs.items()
            },
            upstream,
        )
        return {table.name: result for table, result in results.items()}

    def row_counts(self, *tables: Table) -> DataFrame:
        """Return the stored row count of each table."""
        return union_all(
            self.stored(table)
            .read()
            .selectExpr(f"'{table.name}' AS table_name", "count(*) AS row_count")
            for table in tables
        )


def _run_with_logging(table: Table, job: Job) -> Any:
    try:
        rows_written = job()
    except Exception as error:
        error.add_note(f"while refreshing {table.name}")
        raise
    log.info(
        "refreshed %s%s",
        table.name,
        "" if rows_written is None else f": {rows_written} rows written",
    )
    return rows_written
