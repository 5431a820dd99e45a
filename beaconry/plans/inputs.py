"""Raw warehouse inputs, and tracking of the feed rows that arrived since a job last ran.

Each feed has a ledger. For a stored feed, it summarises each delivery by sender, receiver, arrival time and
event time. For a feed that is read from the data folder, it holds snapshots of the file listing.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from hashlib import sha256
from threading import Lock
from typing import TYPE_CHECKING, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from beaconry.functions.time import (
    UNBOUNDED_SPAN,
    DAY,
    HOUR,
    MICROSECOND,
    Span,
    bucket,
    from_micros,
    merge_spans,
    in_any_span,
)
from beaconry.operators.relational import aggregate, union_all
from beaconry.plans.concurrency import run_jobs
from beaconry.plans.repair import NameFilter
from beaconry.sources.inputs import read_input
from beaconry.sources.schemas import SCHEMAS
from beaconry.storage.files import Folder
from beaconry.storage.table import Layout, Progress, StoredTable

if TYPE_CHECKING:
    from beaconry.plans.warehouse import Warehouse

# Older deliveries are compacted into one log entry, so a job that lags further behind just reprocesses extra data.
REMEMBERED_DELIVERIES = 2000
# A day with corrections in more hours than this is rewritten in full, so it remains a single partition.
PATCHED_HOURS = 3

_SUMMARY_SCHEMA = """src_call string, receiver string,
    ts_first timestamp, ts_last timestamp, sent_first timestamp, sent_last timestamp"""


class FeedOffset(NamedTuple):
    """A position in a feed: its number of stored ``deliveries`` or, before ingestion, its file ``listing``."""

    deliveries: int = 0
    listing: str = ""


class Delivery(NamedTuple):
    """A delivery log entry: the ``spans`` of its rows and, unless compacted, the name of its ledger ``summary``."""

    number: int
    spans: list[list[str]]
    summary: str | None = None

    @property
    def times(self) -> list[Span]:
        return [Span(*span) for span in self.spans]


@dataclass(frozen=True)
class Raw:
    """An input in the warehouse's data folder."""

    name: str
    inputs = ()

    def read(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        return read_input(warehouse.spark, warehouse.data_dir, self.name)


@dataclass(frozen=True)
class Feed(Raw):
    """A beacon feed. Once it has been ingested, it is read from the store instead of the data folder."""

    layout = Layout("ts", DAY, HOUR, order=("src_call", "ts"), presorted=True)

    def read(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        return self.read_periods(warehouse, [span])

    def read_periods(self, warehouse: Warehouse, spans: Sequence[Span]) -> DataFrame:
        stored = warehouse.stored(self)
        return (
            stored.read_periods(spans)
            if stored.exists()
            else super().read(warehouse).filter(in_any_span("ts", spans))
        )

    def deliver(
        self, warehouse: Warehouse, df: DataFrame, progress: Progress | None = None
    ) -> None:
        """Append rows to the stored feed, recording the affected names and time spans in the same commit."""
        warehouse.stored(self).append(
            df, {**(progress or {}), **self._announce(warehouse, df)}
        )

    def correct(
        self,
        warehouse: Warehouse,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the affected hours as ``combine(stored, df)``. Other jobs see the corrections as a new delivery."""
        hours = [
            hour for span in self.layout.periods_of(df) for hour in span.steps(HOUR)
        ]
        days = [
            day
            for day, count in Counter(hour.covering(DAY) for hour in hours).items()
            if count > PATCHED_HOURS
        ]
        if hours:
            warehouse.stored(self).revise(
                [*hours, *days], df, combine, self._announce(warehouse, df)
            )

    def clocks(self, warehouse: Warehouse) -> StoredTable:
        """Return the time index, with one row per observed pair of ``receiver_ts`` hour and ``ts`` hour."""
        return warehouse.table(f"{self.name}_clocks")

    def holding(self, warehouse: Warehouse, event_spans: Sequence[Span]) -> list[Span]:
        """Return ``ts`` spans covering all rows with ``receiver_ts`` in ``event_spans``, regardless of clock skew."""
        time_index = self.clocks(warehouse)
        if UNBOUNDED_SPAN in event_spans or not (
            time_index.exists() and warehouse.stored(self).exists()
        ):
            return [UNBOUNDED_SPAN]
        overlap_condition = " OR ".join(
            f"({Span(span.start).condition('sent_last')} AND {Span(end=span.end).condition('sent_first')})"
            for span in event_spans
        )
        return occupied_spans(
            time_index.read().filter(overlap_condition or "false"),
            "ts_first",
            "ts_last",
        )

    def mark(self, warehouse: Warehouse) -> FeedOffset:
        if warehouse.stored(self).exists():
            return FeedOffset(
                deliveries=max(
                    (delivery.number for delivery in self._deliveries(warehouse)),
                    default=0,
                )
            )
        listing = json.dumps(self._files(warehouse), sort_keys=True)
        ledger = self._ledger(warehouse)
        name = f"listing-{sha256(listing.encode()).hexdigest()[:32]}.json"
        # Concurrent jobs write identical content, so the race is harmless.
        with suppress(FileExistsError):
            if not ledger.has(name):
                ledger.publish_text(name, listing)
        return FeedOffset(listing=name)

    def arrived_since(self, warehouse: Warehouse, offset: FeedOffset) -> list[Span]:
        """Return spans covering the ``ts`` of every row added after ``offset``, including late-arriving rows."""
        if not warehouse.stored(self).exists():
            return occupied_spans(self._unlisted_rows(warehouse, offset), "ts")
        return merge_spans(
            span
            for delivery in self._deliveries(warehouse, offset)
            for span in delivery.times
        )

    def arrivals(self, warehouse: Warehouse, offset: FeedOffset) -> DataFrame:
        """Summarise the rows added after ``offset`` by ``src_call``, ``receiver``, arrival hour and event hour.

        ``ts_first`` and ``ts_last`` bound their arrival time; ``sent_first`` and ``sent_last`` bound ``receiver_ts``.
        """
        if not warehouse.stored(self).exists():
            return _summarise_delivery(self._unlisted_rows(warehouse, offset))
        ledger = self._ledger(warehouse)
        deliveries = self._deliveries(warehouse, offset)
        paths = [
            ledger / delivery.summary for delivery in deliveries if delivery.summary
        ]
        summary_df = warehouse.spark.read.schema(_SUMMARY_SCHEMA).parquet(*paths)
        compacted_spans = [
            span
            for delivery in deliveries
            if not delivery.summary
            for span in delivery.times
        ]
        return (
            summary_df.union(
                _summarise_delivery(self.read_periods(warehouse, compacted_spans))
            )
            if compacted_spans
            else summary_df
        )

    def obsolete_paths(self, warehouse: Warehouse) -> list[str]:
        """Return the paths of ledger summaries that the delivery log does not reference."""
        ledger = self._ledger(warehouse)
        referenced = {delivery.summary for delivery in self._deliveries(warehouse)}
        return [
            ledger / name
            for name in ledger.names("delivery-*")
            if name not in referenced
        ]

    def _announce(self, warehouse: Warehouse, df: DataFrame) -> Progress:
        """Record rows in the ledger and time index. If they are never committed, the extra entries are harmless."""
        stored = warehouse.stored(self)
        time_index = self.clocks(warehouse)
        name = f"delivery-{uuid4().hex}"
        path = self._ledger(warehouse) / name
        _summarise_delivery(df).write.parquet(path)
        summary_df = warehouse.spark.read.schema(_SUMMARY_SCHEMA).parquet(path)
        existing = (
            [time_index.read()]
            if time_index.exists()
            else [_summarise_delivery(stored.read())] if stored.exists() else []
        )
        jobs = {
            "index": lambda: time_index.replace(
                _aggregate_by_hour(union_all([summary_df, *existing]))
            ),
            "spans": lambda: occupied_spans(summary_df, "ts_first", "ts_last"),
        }
        spans = run_jobs(warehouse.spark, jobs)["spans"]
        log = self._deliveries(warehouse)
        log.append(
            Delivery(log[-1].number + 1 if log else 1, _serialize_spans(spans), name)
        )
        if len(log) > REMEMBERED_DELIVERIES:
            log[:2] = [
                Delivery(
                    log[1].number,
                    _serialize_spans(
                        merge_spans(log[0].times + log[1].times, bridging=DAY)
                    ),
                )
            ]
        return {"deliveries": log}

    def _deliveries(
        self, warehouse: Warehouse, offset: FeedOffset = FeedOffset()
    ) -> list[Delivery]:
        log = (
            Delivery(*entry)
            for entry in warehouse.stored(self).progress().get("deliveries", [])
        )
        return [delivery for delivery in log if delivery.number > offset.deliveries]

    def _ledger(self, warehouse: Warehouse) -> Folder:
        return Folder(warehouse.spark, f"{warehouse.store}/{self.name}_ledger")

    def _files(self, warehouse: Warehouse) -> dict[str, list[int]]:
        return Folder(warehouse.spark, warehouse.data_dir).files(f"{self.name}.parquet")

    def _unlisted_rows(self, warehouse: Warehouse, offset: FeedOffset) -> DataFrame:
        """Read the files added or modified since the offset's listing, or all files if that listing is missing."""
        ledger = self._ledger(warehouse)
        listing = (
            json.loads(ledger.read_text(offset.listing))
            if offset.listing and ledger.has(offset.listing)
            else {}
        )
        changed_files = (
            name
            for name, metadata in self._files(warehouse).items()
            if listing.get(name) != metadata
        )
        reader = warehouse.spark.read.schema(SCHEMAS[self.name])
        return reader.parquet(
            *(f"{warehouse.data_dir}/{name}" for name in changed_files)
        )


@dataclass(frozen=True)
class ByEventTime:
    """A feed view that filters on ``receiver_ts`` and scans only the arrival hours that contain matching rows."""

    feed: Feed

    @property
    def inputs(self) -> tuple[Feed]:
        return (self.feed,)

    def read(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        return self.read_periods(warehouse, [span])

    def read_periods(self, warehouse: Warehouse, spans: Sequence[Span]) -> DataFrame:
        candidates_df = self.feed.read_periods(
            warehouse, self.feed.holding(warehouse, spans)
        )
        return candidates_df.filter(in_any_span("receiver_ts", spans))


class FeedSnapshot:
    """Feed offsets shared by all jobs in a run, so that no job records an offset ahead of its inputs."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self._lock = warehouse, Lock()
        self._marks: dict[Feed, FeedOffset] = {}
        self._spans: dict[tuple[Feed, FeedOffset], list[Span]] = {}

    def mark(self, feed: Feed) -> FeedOffset:
        with self._lock:
            if feed not in self._marks:
                self._marks[feed] = feed.mark(self.warehouse)
            return self._marks[feed]

    def since(self, feed: Feed, offset: FeedOffset) -> list[Span]:
        if offset == self.mark(feed):
            return []
        with self._lock:
            if (feed, offset) not in self._spans:
                self._spans[feed, offset] = feed.arrived_since(self.warehouse, offset)
            return self._spans[feed, offset]


@dataclass(frozen=True)
class Backlog:
    """The data added to a table's upstream feeds since the offsets in ``marks``."""

    news: FeedSnapshot
    marks: Mapping[Feed, FeedOffset]

    @property
    def spans(self) -> list[Span]:
        return merge_spans(
            span
            for feed, offset in self.marks.items()
            for span in self.news.since(feed, offset)
        )

    @property
    def arrivals(self) -> DataFrame:
        return union_all(
            feed.arrivals(self.news.warehouse, offset)
            for feed, offset in self.marks.items()
        )

    def names(self, *columns: str, span: Span = UNBOUNDED_SPAN) -> NameFilter:
        """Return a filter for the names in ``columns`` of the new rows within an hour-aligned span."""
        arrivals_df = self.arrivals.filter(span.condition("ts_first"))
        return NameFilter.of(
            arrivals_df.selectExpr(f"explode(array({', '.join(columns)}))")
        )


def occupied_spans(
    df: DataFrame, start_col: str, end_col: str | None = None
) -> list[Span]:
    """Return tight spans covering each row's ``start_col``, or its range up to ``end_col``. At most one per hour."""
    non_null_df = df.filter(f"{start_col} IS NOT NULL")
    bounds_df = aggregate(
        non_null_df,
        [bucket(start_col, HOUR)],
        f"unix_micros(min({start_col}))",
        f"unix_micros(max({end_col or start_col}))",
    )
    spans = (
        Span(from_micros(start), from_micros(end) + MICROSECOND)
        for _, start, end in bounds_df.collect()
    )
    return merge_spans(spans, bridging=HOUR)


def _summarise_delivery(df: DataFrame) -> DataFrame:
    time_columns = {"ts": "ts", "sent": "receiver_ts"}
    bounds = (
        f"{column} AS {prefix}_{suffix}"
        for prefix, column in time_columns.items()
        for suffix in ("first", "last")
    )
    return _aggregate_by_hour(
        df.selectExpr("src_call", "receiver", *bounds), "src_call", "receiver"
    )


def _aggregate_by_hour(summary_df: DataFrame, *group_keys: str) -> DataFrame:
    hour_buckets = [
        f"{bucket(f'{prefix}_first', HOUR)} AS {prefix}_hour"
        for prefix in ("ts", "sent")
    ]
    bounds = {
        "ts_first": "min",
        "ts_last": "max",
        "sent_first": "min",
        "sent_last": "max",
    }
    agg_exprs = (
        f"{agg_func}({column}) AS {column}" for column, agg_func in bounds.items()
    )
    return aggregate(summary_df, [*group_keys, *hour_buckets], *agg_exprs).select(
        *group_keys, *bounds
    )


def _serialize_spans(spans: list[Span]) -> list[list[str]]:
    return [[span.start.isoformat(), span.end.isoformat()] for span in spans]
