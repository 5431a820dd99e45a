"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes existing data before writing. Here every write goes to a new
folder, and a small version file (the manifest) lists the folders that make up the table. Publishing
the manifest is the only step visible to readers, and it commits the job's progress with the data.
A job that fails before then leaves the previous version intact. Jobs may write to different periods
of a table concurrently, and rows may be appended at any time. A job whose rows were rewritten by
another job fails with a write conflict and must be rerun.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from functools import cached_property
from itertools import filterfalse
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from beaconry.functions.time import (
    UNBOUNDED_SPAN,
    DAY,
    HOUR,
    Span,
    bucket,
    from_micros,
    timestamp_literal,
    merge_spans,
    utc,
    utc_date,
    in_any_span,
)
from beaconry.operators.upsert import OnConflict, upsert
from beaconry.storage.files import Folder
from beaconry.storage.scratch import applied, materialize, get_sort_split_settings

Progress = Mapping[str, Any]
Partitions = dict[str, list[str]]

_UNPARTITIONED = "all"


def prefer_microsecond_timestamps(spark: SparkSession) -> None:
    """Write Parquet timestamps as microseconds, unless the session configures another type.

    Spark's default, INT96, has no column statistics, so time filters cannot skip data within a file.
    """
    config_key = "spark.sql.parquet.outputTimestampType"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, "TIMESTAMP_MICROS")


@dataclass(frozen=True)
class Layout:
    """A table's time partitioning, which lets reads and updates prune the periods they do not need.

    A ``period`` written in a single write becomes one partition folder, so bulk loads create few files.
    Updates work on sub-partitions of length ``grain``: each updated grain gets its own folder, which
    supersedes that part of its period. Both lengths must be whole numbers of hours.

    ``order`` lists the sort columns within each grain. Set ``presorted`` for input that is roughly
    in time order to skip the shuffle by period. Such rows are sorted by the task that reads them,
    so they are read in small input splits.
    """

    time: str = "ts"
    period: timedelta = DAY
    grain: timedelta | None = None
    order: tuple[str, ...] = ()
    presorted: bool = False

    def __post_init__(self) -> None:
        object.__setattr__(self, "grain", min(self.grain or self.period, self.period))
        if self.grain < HOUR or self.grain % HOUR or self.period % self.grain:
            raise ValueError(
                "a grain is a whole number of hours, and a period a whole number of grains"
            )

    def label(self, duration: timedelta) -> str:
        """Return SQL for a row's partition label: start date, start hour if needed, and length in hours for grains."""
        start_expr = bucket(self.time, duration)
        hour_expr = (
            f"'T' || lpad(pmod(unix_seconds({start_expr}), 86400) DIV 3600, 2, '0')"
            if duration % DAY
            else "''"
        )
        return f"concat({utc_date(start_expr)}, {hour_expr}, '{'' if duration == self.period else f'_{duration // HOUR}'}')"

    def periods_of(self, rows: DataFrame) -> list[Span]:
        """Return the merged spans of the grains that contain rows. The date range bounds how many are collected."""
        starts = (
            rows.selectExpr(f"unix_micros({bucket(self.time, self.grain)})")
            .distinct()
            .collect()
        )
        return merge_spans(
            Span(from_micros(start), from_micros(start) + self.grain)
            for (start,) in starts
        )

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by period. Unlike a repartition, this splits skewed periods across tasks."""
        return (
            rows.selectExpr("*", f"{self.label(self.period)} AS period")
            .hint("rebalance", "period")
            .drop("period")
        )


@dataclass
class _Version:
    """Manifest of one table version. ``patched`` lists the grains whose rows in period folders are superseded."""

    number: int = 0
    schema: dict | None = None
    time: str | None = None
    period_hours: int | None = None
    parts: Partitions = field(default_factory=dict)
    progress: dict = field(default_factory=dict)
    patched: list[str] = field(default_factory=list)

    def period(self, label: str) -> Span:
        if label == _UNPARTITIONED:
            return UNBOUNDED_SPAN
        start, _, hours = label.partition("_")
        return Span(start, utc(start) + int(hours or self.period_hours) * HOUR)

    def labels_in(self, labels: Iterable[str], spans: Sequence[Span]) -> list[str]:
        return [
            label
            for label in labels
            if any(not (self.period(label) & span).is_empty for span in spans)
        ]

    def parts_in(self, spans: Sequence[Span]) -> Partitions:
        return {label: self.parts[label] for label in self.labels_in(self.parts, spans)}

    def paths_in(self, spans: Sequence[Span]) -> set[str]:
        return {path for paths in self.parts_in(spans).values() for path in paths}

    def outlasting(self, replaced_spans: Sequence[Span]) -> list[str]:
        """Return the labels of the partitions that are not fully superseded after replacing the given spans."""
        superseded = merge_spans([*replaced_spans, *map(self.period, self.patched)])
        return [
            label
            for label in self.parts
            if self.period(label).without(
                replaced_spans if _is_grain(label) else superseded
            )
        ]


def _is_grain(label: str) -> bool:
    return "_" in label


class WriteConflictError(RuntimeError):
    """Raised when two jobs try to write the same rows."""


class StoredTable:
    """A versioned Parquet table. ``layout`` is only used for writes; without it the table is unpartitioned.

    An existing table keeps its partition period unless ``period`` overrides it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: Layout | None = None,
        period: timedelta | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._declared, self._period = layout, period

    @cached_property
    def layout(self) -> Layout | None:
        if self._declared is None:
            return None
        hours = self._latest().period_hours
        return replace(
            self._declared,
            period=self._period or (hours * HOUR if hours else self._declared.period),
        )

    def exists(self) -> bool:
        return self.folder.last_name("versions/*.json") is not None

    def progress(self) -> dict:
        """Return the progress metadata committed by writers."""
        return self._latest().progress

    def owner(self) -> str | None:
        """Return the job that has exclusive ownership of the table, if any."""
        return self.folder.read_text("owner") if self.folder.has("owner") else None

    def claim(self, owner: str) -> None:
        """Reserve the table for a job that builds it from scratch and would double-count other jobs' rows."""
        if self.owner() == owner:
            return
        if self.exists() or self.owner():
            raise WriteConflictError(
                f"{self.folder.path} is already maintained by another job than {owner}"
            )
        self.folder.publish_text("owner", owner)

    def periods(self) -> list[Span]:
        """Return the time spans covered by the table's partitions."""
        version = self._latest()
        return merge_spans(map(version.period, version.parts))

    def read(self, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        """Read a snapshot of the current version within a span. Later writes do not affect the result."""
        return self.read_periods([span])

    def read_periods(self, spans: Sequence[Span]) -> DataFrame:
        """Like :meth:`read`, for any number of spans."""
        return self._rows(self._latest(), spans)

    def replace(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Overwrite the whole table."""
        self._commit(self._latest(), rows, [UNBOUNDED_SPAN], progress)

    def append(self, rows: DataFrame, progress: Progress | None = None) -> None:
        """Append rows to their time partitions."""
        self._commit(self._latest(), rows, [], progress)

    def replace_periods(
        self, rows: DataFrame, spans: Sequence[Span], progress: Progress | None = None
    ) -> None:
        """Overwrite the given spans with ``rows``, ignoring input rows outside them."""
        self._exchange(self._latest(), rows, spans, progress)

    def update(self, span: Span, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Apply a row-wise ``transform`` to the stored rows within a span. Concurrent appends are preserved."""
        version = self._latest()
        self._exchange(
            version,
            transform(self._rows(version, [span])),
            [span],
            None,
            beside_appends=True,
        )

    def revise(
        self,
        periods: Sequence[Span],
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        progress: Progress | None = None,
    ) -> None:
        """Overwrite whole grains with ``merge_fn(existing, rows)``, or with ``rows`` if they have no data yet."""
        version = self._latest()
        periods = self._whole_grains(periods)
        if version.parts_in(periods):
            rows = merge_fn(self._rows(version, periods), rows)
        self._commit(version, rows, periods, progress)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        on_conflict: OnConflict,
        cheap_to_reread: bool = False,
        exhaustive: bool = False,
    ) -> int:
        """Upsert rows on a key that includes the time column. Return the number of rows inserted or updated.

        With ``exhaustive``, the input holds all keys of its grains, so unmatched rows in those grains are deleted.
        """
        version = self._latest()
        periods = []
        merged_df = rows.selectExpr("*", "true AS written")
        if version.parts:
            rows = rows if cheap_to_reread else materialize(rows)
            periods = self.layout.periods_of(rows)
            existing_df = self._rows(version, periods)
            merged_df = upsert(
                (
                    existing_df.join(rows, list(keys), "semi")
                    if exhaustive
                    else existing_df
                ),
                rows,
                keys,
                on_conflict,
            )
        observation = Observation()
        written_count = expr("count_if(written) AS n")
        partitions = self._write(
            version,
            merged_df,
            periods,
            lambda df: df.observe(observation, written_count).drop("written"),
        )
        self._publish(version, rows.schema, partitions, periods, None)
        return observation.get["n"] if partitions else 0

    def note(self, progress: Progress) -> None:
        """Commit progress metadata without changing any rows."""
        version = self._latest()
        self._publish(version, StructType.fromJson(version.schema), {}, [], progress)

    def compact(self, span: Span = UNBOUNDED_SPAN) -> None:
        """Compact each period in the span that has multiple folders into a few sorted files."""
        version, folder_counts = self._latest(), Counter()
        for label, paths in version.parts_in(
            [span.covering(self.layout.period)]
        ).items():
            folder_counts[version.period(label).covering(self.layout.period)] += len(
                paths
            )
        if periods := [period for period, count in folder_counts.items() if count > 1]:
            rows = self._rows(version, periods)
            rows = self.layout.gathered(rows) if self.layout.presorted else rows
            self._commit(version, rows, periods, None, beside_appends=True)

    def obsolete_paths(self) -> list[str]:
        """Return the paths the current version does not reference. Delete them only when no job is using the table."""
        active_paths = self._latest().paths_in([UNBOUNDED_SPAN])
        active_dirs = {path.split("/")[0] for path in active_paths}
        obsolete = [
            f"versions/{name}" for name in self.folder.names("versions/*.json")[:-1]
        ]
        for data_dir in self.folder.names("data-*"):
            period_paths = [
                f"{data_dir}/{name}"
                for name in self.folder.names(f"{data_dir}/period=*")
            ]
            obsolete += (
                [path for path in period_paths if path not in active_paths]
                if data_dir in active_dirs
                else [data_dir]
            )
        return [self.folder / path for path in obsolete]

    def _latest(self) -> _Version:
        name = self.folder.last_name("versions/*.json")
        return (
            _Version(**json.loads(self.folder.read_text(f"versions/{name}")))
            if name
            else _Version()
        )

    def _rows(self, version: _Version, spans: Sequence[Span]) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"no table has been written at {self.folder.path}")
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        partitions = version.parts_in(spans)

        def read_partitions(labels: Iterable[str]) -> DataFrame:
            return reader.parquet(
                *(self.folder / path for label in labels for path in partitions[label])
            )

        if patches := [
            version.period(label) for label in version.labels_in(version.patched, spans)
        ]:
            grain_expr = bucket(version.time, patches[0].end - patches[0].start)
            is_unpatched = f"{grain_expr} NOT IN ({', '.join(timestamp_literal(patch.start) for patch in patches)})"
            rows = (
                read_partitions(filterfalse(_is_grain, partitions))
                .filter(is_unpatched)
                .union(read_partitions(filter(_is_grain, partitions)))
            )
        else:
            rows = read_partitions(partitions)
        return (
            rows
            if version.time is None or UNBOUNDED_SPAN in spans
            else rows.filter(in_any_span(version.time, spans))
        )

    def _whole_grains(self, spans: Iterable[Span]) -> list[Span]:
        return merge_spans(
            span.covering(self.layout.grain) for span in spans if not span.is_empty
        )

    def _exchange(
        self,
        snapshot: _Version,
        rows: DataFrame,
        spans: Sequence[Span],
        progress: Progress | None,
        **options: bool,
    ) -> None:
        rows = rows.filter(in_any_span(self.layout.time, spans))
        grains = self._whole_grains(spans)
        retained_spans = [
            remainder for grain in grains for remainder in grain.without(spans)
        ]
        if snapshot.parts_in(retained_spans):
            rows = rows.unionByName(self._rows(snapshot, retained_spans))
        self._commit(snapshot, rows, grains, progress, **options)

    def _commit(
        self,
        snapshot: _Version,
        rows: DataFrame,
        replaced_spans: Sequence[Span],
        progress: Progress | None,
        **options: bool,
    ) -> None:
        self._publish(
            snapshot,
            rows.schema,
            self._write(snapshot, rows, replaced_spans),
            replaced_spans,
            progress,
            **options,
        )

    def _write(
        self,
        snapshot: _Version,
        rows: DataFrame,
        replaced_spans: Sequence[Span],
        final_transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> Partitions:
        """Write rows to a new folder. ``final_transform`` runs in the write tasks, so retries do not double-count."""
        prefer_microsecond_timestamps(rows.sparkSession)
        data_dir = f"data-{uuid4().hex}"
        layout = self.layout
        if layout is None:
            final_transform(rows).write.parquet(self.folder / data_dir)
            return {_UNPARTITIONED: [data_dir]}
        label_expr = layout.label(layout.period)
        if layout.grain < layout.period:
            existing_periods = (
                snapshot.period(label).covering(layout.period)
                for label in snapshot.outlasting(replaced_spans)
            )
            label_expr = f"IF({in_any_span(layout.time, existing_periods)}, {layout.label(layout.grain)}, {label_expr})"
        rows = final_transform(rows if layout.presorted else layout.gathered(rows))
        rows = rows.selectExpr("*", f"{label_expr} AS period")
        sort_keys = (
            [expr(bucket(layout.time, layout.grain)), *layout.order]
            if layout.order
            else [layout.time]
        )
        with applied(
            self.spark, get_sort_split_settings(self.spark) if layout.presorted else {}
        ):
            rows.sortWithinPartitions("period", *sort_keys).write.partitionBy(
                "period"
            ).parquet(self.folder / data_dir)
        return {
            name.removeprefix("period="): [f"{data_dir}/{name}"]
            for name in self.folder.names(f"{data_dir}/period=*")
        }

    def _publish(
        self,
        snapshot: _Version,
        schema: StructType,
        new_partitions: Partitions,
        replaced_spans: Sequence[Span],
        progress: Progress | None,
        beside_appends: bool = False,
    ) -> None:
        """Commit ``new_partitions`` in place of ``replaced_spans``, checking for write conflicts since ``snapshot``."""
        latest = self._latest()
        snapshot_paths = snapshot.paths_in(replaced_spans)
        latest_paths = latest.paths_in(replaced_spans)
        was_rewritten = snapshot_paths - latest_paths or snapshot.labels_in(
            snapshot.patched, replaced_spans
        ) != latest.labels_in(latest.patched, replaced_spans)
        if was_rewritten or (latest_paths - snapshot_paths and not beside_appends):
            raise WriteConflictError(
                f"another job has changed the same periods of {self.folder.path}"
            )
        retained_labels = set(latest.outlasting(replaced_spans))
        partition_spec = (
            (self.layout.time, self.layout.period // HOUR)
            if self.layout
            else (None, None)
        )
        if retained_labels and partition_spec != (latest.time, latest.period_hours):
            raise ValueError(
                f"{self.folder.path} is split differently; replace it whole to change its layout"
            )

        partitions = {}
        for label in sorted({*latest.parts, *new_partitions}):
            retained_paths = [
                path
                for path in latest.parts.get(label, ())
                if label in retained_labels or path not in snapshot_paths
            ]
            if paths := retained_paths + new_partitions.get(label, []):
                partitions[label] = paths
        retained_periods = merge_spans(
            latest.period(label) for label in retained_labels if not _is_grain(label)
        )
        patched = set(latest.labels_in(latest.patched, retained_periods))
        for label in filterfalse(
            _is_grain, retained_labels & snapshot.parts_in(replaced_spans).keys()
        ):
            grains = (
                grain
                for span in replaced_spans
                for grain in (span & latest.period(label)).steps(self.layout.grain)
            )
            patched |= {
                f"{grain.start.isoformat()}_{self.layout.grain // HOUR}"
                for grain in grains
            }
        progress = {**latest.progress, **(progress or {})}
        version = _Version(
            latest.number + 1,
            schema.jsonValue(),
            *partition_spec,
            partitions,
            progress,
            sorted(patched),
        )
        self.folder.publish_text(
            f"versions/{version.number:012d}.json", json.dumps(asdict(version))
        )
