"""Materialization and refresh strategies for derived tables.

A table is a function (``build``) of its ``inputs``. Until it is materialized, it is computed on
read, like a view. Refresh behaviour depends on the table type. An incremental refresh (``catch_up``)
recomputes only the spans affected by rows that have arrived in its feeds since the previous one.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import TYPE_CHECKING, Any, Protocol

from pyspark.sql import DataFrame

from beaconry.functions.time import (
    UNBOUNDED_SPAN,
    DAY,
    HOUR,
    MICROSECOND,
    WEEK,
    Span,
    merge_spans,
    utc,
    in_any_span,
)
from beaconry.operators.differences import checksum
from beaconry.operators.relational import union_all
from beaconry.operators.upsert import OnConflict
from beaconry.plans.inputs import (
    Backlog,
    Feed,
    FeedOffset,
    FeedSnapshot,
    occupied_spans,
)
from beaconry.plans.repair import replace_rows, last_revision, revised_since
from beaconry.storage.table import Layout

if TYPE_CHECKING:
    from beaconry.plans.warehouse import Warehouse

HOURLY = Layout("ts", DAY, grain=HOUR)
DAILY = Layout("ts", WEEK, grain=DAY)

# Maximum gap between affected spans that are merged into a single refresh.
_QUIET_NIGHT = 12 * HOUR
_LAST_RUN = "scheduled_as_of"
_FEEDS_SEEN = "feeds_seen"
_REVISIONS_SEEN = "revisions_seen"


class Input(Protocol):
    """An upstream dependency of a table."""

    inputs: tuple[Input, ...]

    def read(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> Any: ...


def feeds_behind(source: Input) -> set[Feed]:
    return (
        {source}
        if isinstance(source, Feed)
        else set().union(*map(feeds_behind, source.inputs))
    )


@dataclass(frozen=True)
class During:
    """An input filtered to a span derived from the run timestamp."""

    source: Input
    span_at: Callable[[datetime], Span]

    @property
    def inputs(self) -> tuple[Input, ...]:
        return (self.source,)

    def read(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        return self.source.read(warehouse, self.span_at(warehouse.as_of))


def recent(source: Input, lookback: timedelta) -> During:
    """Filter an input to rows strictly later than ``as_of - lookback``."""
    return During(source, lambda as_of: Span(as_of - lookback + MICROSECOND))


@dataclass(frozen=True)
class IfStored:
    """An input that reads ``table`` if it is materialized, falling back to ``otherwise`` or ``None``."""

    table: Table
    otherwise: Input | None = None

    @property
    def inputs(self) -> tuple[Input, ...]:
        return (self.table, self.otherwise) if self.otherwise else (self.table,)

    def read(
        self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN
    ) -> DataFrame | None:
        source = self.table if warehouse.stored(self.table).exists() else self.otherwise
        return source and source.read(warehouse, span)


class AsOf:
    """An input that provides the run timestamp."""

    inputs = ()

    def read(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> datetime:
        return warehouse.as_of


@dataclass(frozen=True, eq=False)
class View:
    """A transformation that is cheap enough to recompute on every read."""

    build: Callable[..., DataFrame] = field(repr=False)
    inputs: tuple[Input, ...] = field(repr=False)

    def derive(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        return self.build(*(source.read(warehouse, span) for source in self.inputs))

    def read(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        return self.derive(warehouse, span)


@dataclass(frozen=True, eq=False, kw_only=True)
class Table(View):
    """A view that can be materialized. ``shared`` tables are read often, so they are materialized before first use."""

    name: str
    layout: Layout | None = None
    shared: bool = False

    def read(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        stored = warehouse.stored(self)
        return stored.read(span) if stored.exists() else self.derive(warehouse, span)

    def read_periods(self, warehouse: Warehouse, spans: Sequence[Span]) -> DataFrame:
        """Like :meth:`read`, for any number of spans."""
        if (stored := warehouse.stored(self)).exists():
            return stored.read_periods(spans)
        return self.derive(warehouse).filter(in_any_span(self.layout.time, spans))

    def refresh(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> int | None:
        """Refresh the stored table for a span. Keyed tables return the number of rows written."""
        raise NotImplementedError

    def affected(self, warehouse: Warehouse, input_spans: Sequence[Span]) -> list[Span]:
        """Return the spans to refresh for feed rows whose ``ts`` falls within ``input_spans``."""
        return [UNBOUNDED_SPAN]

    def last_caught_up(self, warehouse: Warehouse) -> datetime | None:
        last_run = warehouse.stored(self).progress().get(_LAST_RUN)
        return last_run and utc(last_run)

    def is_behind(self, warehouse: Warehouse, snapshot: FeedSnapshot) -> bool:
        """Return whether ``as_of`` has advanced or rows have arrived since the last incremental refresh."""
        last_run = self.last_caught_up(warehouse)
        return (
            last_run is None
            or last_run < warehouse.as_of
            or bool(self._backlog(warehouse, snapshot).spans)
        )

    def catch_up(self, warehouse: Warehouse, snapshot: FeedSnapshot) -> int | None:
        """Refresh fully on the first run and incrementally afterwards, including all late-arriving data."""
        offsets = {feed.name: snapshot.mark(feed) for feed in feeds_behind(self)}
        revisions = {
            table.name: last_revision(warehouse.stored(table))
            for table in self._tables_read
        }
        count = self.take_in(
            warehouse,
            (
                self._backlog(warehouse, snapshot)
                if self.last_caught_up(warehouse)
                else None
            ),
        )
        checkpoint = {_FEEDS_SEEN: offsets, _REVISIONS_SEEN: revisions}
        warehouse.stored(self).note(
            {_LAST_RUN: warehouse.as_of.isoformat(), **checkpoint}
        )
        return count

    def take_in(self, warehouse: Warehouse, backlog: Backlog | None) -> int | None:
        """Refresh the spans affected by ``backlog``, or the whole table if it is ``None``."""
        row_counts = [
            self.refresh(warehouse, span) for span in self.due(warehouse, backlog)
        ]
        return None if None in row_counts else sum(row_counts)

    def due(self, warehouse: Warehouse, backlog: Backlog | None) -> list[Span]:
        """Return the spans affected by the backlog, upstream revisions and the time since the last run."""
        if backlog is None:
            return [UNBOUNDED_SPAN]
        seen_revisions = warehouse.stored(self).progress().get(_REVISIONS_SEEN, {})
        changed_spans = [
            Span(self.last_caught_up(warehouse), warehouse.as_of),
            *backlog.spans,
        ]
        for table in self._tables_read:
            changed_spans += table.aftermath(
                warehouse, backlog.spans, seen_revisions.get(table.name, 0)
            )
        return merge_spans(
            self.affected(warehouse, merge_spans(changed_spans)), bridging=_QUIET_NIGHT
        )

    def aftermath(
        self, warehouse: Warehouse, input_spans: Sequence[Span], revision: int
    ) -> list[Span]:
        """Return the spans revised since ``revision``, which can be much later than the rows that caused the change."""
        return revised_since(warehouse.stored(self), revision)

    @property
    def _tables_read(self) -> list[Table]:
        return [source for source in self.inputs if isinstance(source, Table)]

    def _backlog(self, warehouse: Warehouse, snapshot: FeedSnapshot) -> Backlog:
        offsets = warehouse.stored(self).progress().get(_FEEDS_SEEN, {})
        return Backlog(
            snapshot,
            {
                feed: FeedOffset(*offsets.get(feed.name, ()))
                for feed in feeds_behind(self)
            },
        )


def follows_feeds(warehouse: Warehouse, source: Input) -> bool:
    """Return whether an input changes in sync with its feeds. Streamed or range-refreshed tables may not."""
    if not feeds_behind(source):
        return True
    if (
        isinstance(source, Table)
        and warehouse.stored(source).exists()
        and not source.last_caught_up(warehouse)
    ):
        return False
    return all(follows_feeds(warehouse, upstream) for upstream in source.inputs)


@dataclass(frozen=True, eq=False, kw_only=True)
class Snapshot(Table):
    """A table overwritten in full on refresh. If days are independent, set ``by_day`` to refresh incrementally."""

    by_day: bool = False

    def derive(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        df = super().derive(
            warehouse, span.covering(DAY) if self.by_day else UNBOUNDED_SPAN
        )
        return df.filter(span.condition(self.layout.time)) if self.layout else df

    def affected(self, warehouse: Warehouse, input_spans: Sequence[Span]) -> list[Span]:
        return (
            [span.covering(DAY) for span in input_spans]
            if self.by_day
            else [UNBOUNDED_SPAN]
        )

    def is_on_demand(self, warehouse: Warehouse) -> bool:
        """Return whether the table has no dedicated job and must be refreshed by its consumers."""
        return warehouse.stored(self).progress().get("on_demand", False)

    def refresh(
        self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN, on_demand: bool = False
    ) -> None:
        stored = warehouse.stored(self)
        day_span = span.covering(DAY)
        if self.by_day and stored.exists():
            stored.replace_periods(self.derive(warehouse, day_span), [day_span])
        else:
            stored.replace(self.derive(warehouse), {"on_demand": on_demand})


class EmptyLoadError(ValueError):
    """Raised when an input has no valid rows, which is treated as a failed download."""


@dataclass(frozen=True, eq=False, kw_only=True)
class FullLoad(Snapshot):
    """A table overwritten with the valid rows of an external input. An empty load never overwrites existing data."""

    def refresh(
        self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN, on_demand: bool = False
    ) -> None:
        self.replace(warehouse, self.derive(warehouse), on_demand)

    def replace(
        self, warehouse: Warehouse, df: DataFrame, on_demand: bool = False
    ) -> None:
        stored = warehouse.stored(self)
        if stored.exists() and df.isEmpty() and not stored.read().isEmpty():
            raise EmptyLoadError(
                f"the input of {self.name} has no valid row; the former table stays"
            )
        stored.replace(df, {"on_demand": on_demand})


@dataclass(frozen=True, eq=False, kw_only=True)
class EnrichedFeed(Table):
    """A stored feed (the first input) whose rows ``build`` enriches in place after ingestion."""

    def affected(self, warehouse: Warehouse, input_spans: Sequence[Span]) -> list[Span]:
        return list(input_spans)

    def is_behind(self, warehouse: Warehouse, snapshot: FeedSnapshot) -> bool:
        return warehouse.stored(self).exists() and super().is_behind(
            warehouse, snapshot
        )

    def refresh(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> None:
        lookup_dfs = [source.read(warehouse) for source in self.inputs[1:]]
        warehouse.stored(self).update(span, lambda df: self.build(df, *lookup_dfs))


@dataclass(frozen=True, eq=False, kw_only=True)
class Rollup(Table):
    """An aggregate over time buckets of ``width``. A refresh overwrites the buckets fully contained in its span.

    Reads are always up to date: ranges without complete stored buckets are computed on the fly.
    An incremental refresh handles late rows of any age. The simpler regular refresh covers from
    ``lookback`` to one bucket before the run, and rows that arrive later require a backfill.
    """

    width: timedelta
    lookback: timedelta

    def regular_span(self, now: datetime) -> Span:
        return Span(now - self.lookback, now - self.width).inside(self.width)

    def affected(self, warehouse: Warehouse, input_spans: Sequence[Span]) -> list[Span]:
        return [span.covering(self.width) for span in input_spans]

    def derive(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        return (
            super()
            .derive(warehouse, span.covering(self.width))
            .filter(span.condition("ts"))
        )

    def complete_spans(self, warehouse: Warehouse) -> list[Span]:
        """Return the spans whose stored buckets are complete. A stream-maintained table counts as fully complete."""
        stored = warehouse.stored(self)
        if not stored.exists():
            return []
        bounds = stored.progress().get("complete")
        return (
            [UNBOUNDED_SPAN]
            if bounds is None
            else [Span(start, end) for start, end in bounds]
        )

    def current(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        """Return the buckets that start within a span, with ``is_stored`` false for those computed on the fly."""
        complete = [*self.complete_spans(warehouse), *warehouse.refreshed[self]]
        dfs = [
            self.derive(warehouse, gap).selectExpr("*", "false AS is_stored")
            for gap in (span.without(complete) if complete else [span])
        ]
        if complete:
            stored_df = warehouse.stored(self).read_periods(
                [span & part for part in complete]
            )
            dfs.append(stored_df.selectExpr("*", "true AS is_stored"))
        return union_all(dfs)

    def read(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        return self.current(warehouse, span).drop("is_stored")

    def read_periods(self, warehouse: Warehouse, spans: Sequence[Span]) -> DataFrame:
        return union_all(self.read(warehouse, span) for span in spans)

    def refresh(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> None:
        self._replace(warehouse, [span])

    def take_in(self, warehouse: Warehouse, backlog: Backlog | None) -> None:
        self._replace(warehouse, self.due(warehouse, backlog))

    def _replace(self, warehouse: Warehouse, spans: Sequence[Span]) -> None:
        if not (spans := merge_spans(span.inside(self.width) for span in spans)):
            return
        closed_span = Span(end=warehouse.as_of).inside(self.width)
        complete = merge_spans(
            [*self.complete_spans(warehouse), *(span & closed_span for span in spans)]
        )
        progress = {
            "complete": [
                (part.start.isoformat(), part.end.isoformat()) for part in complete
            ]
        }
        (source,) = self.inputs
        warehouse.stored(self).replace_periods(
            self.build(source.read_periods(warehouse, spans)), spans, progress
        )
        warehouse.refreshed[self].extend(spans)


@dataclass(frozen=True, eq=False, kw_only=True)
class Upserted(Table):
    """A table upserted by key, so refresh spans can safely repeat and overlap.

    ``whole_days`` expands spans to day boundaries. A feed row can affect output rows within
    ``margin`` of it, measured on the table's partition time column. With ``retractable``, stored rows
    are deleted when a refresh of their day no longer produces them.

    An incremental refresh goes beyond an upsert: it also corrects and deletes rows invalidated by new data.
    """

    keys: tuple[str, ...]
    on_conflict: OnConflict
    whole_days: bool = False
    margin: timedelta = timedelta(0)
    retractable: bool = False

    def derive(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        span = self._whole(span)
        return (
            super()
            .derive(warehouse, span.widened(self.margin))
            .filter(span.condition(self.layout.time))
        )

    def affected(self, warehouse: Warehouse, input_spans: Sequence[Span]) -> list[Span]:
        if (
            self.layout.time != "ts"
            and input_spans
            and UNBOUNDED_SPAN not in input_spans
        ):
            (feed,) = feeds_behind(self)
            df = union_all(
                feed.read(warehouse, span)
                for span in merge_spans(input_spans, bridging=_QUIET_NIGHT)
            )
            input_spans = occupied_spans(df, self.layout.time)
        return merge_spans(
            (self._whole(span.widened(self.margin)) for span in input_spans),
            bridging=_QUIET_NIGHT,
        )

    def _whole(self, span: Span) -> Span:
        return span.covering(DAY) if self.whole_days else span

    def refresh(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> int:
        df = self.derive(warehouse, span)
        return warehouse.stored(self).upsert(
            df, self.keys, self.on_conflict, exhaustive=self.retractable
        )

    def take_in(self, warehouse: Warehouse, backlog: Backlog | None) -> int:
        stored = warehouse.stored(self)
        if not stored.exists():
            return self.refresh(warehouse)
        spans = self.due(warehouse, backlog)
        return sum(
            replace_rows(
                stored, stored.read(span), self.derive(warehouse, span), self.keys
            )
            for span in spans
        )


@dataclass(frozen=True, eq=False, kw_only=True)
class TrackTable(Upserted):
    """A table computed per sender from the first input, using ``receiver_ts`` as the event time.

    An incremental refresh recomputes only the senders with new rows and the minutes those were sent in, in one pass.
    The other inputs are lookup tables. If one changes, all rows are recomputed and the days that differ are rewritten.
    """

    def lookups_used(self, warehouse: Warehouse) -> list[int | None] | None:
        """Return the checksums of the lookup tables used for the stored rows, or ``None`` during a full recompute."""
        return warehouse.stored(self).progress().get("lookups", [])

    def take_in(self, warehouse: Warehouse, backlog: Backlog | None) -> int:
        stored = warehouse.stored(self)
        lookup_dfs = (lookup.read(warehouse) for lookup in self.inputs[1:])
        checksums = [
            df.selectExpr(checksum(df.columns)).first()[0] for df in lookup_dfs
        ]
        if checksums == self.lookups_used(warehouse):
            return (
                self._follow(warehouse, backlog)
                if backlog
                else super().take_in(warehouse, None)
            )
        if stored.exists():
            stored.note({"lookups": None})
        rows_written = super().take_in(warehouse, None)
        stored.note({"lookups": checksums})
        return rows_written

    def _follow(self, warehouse: Warehouse, backlog: Backlog) -> int:
        if not backlog.spans:
            return 0
        stored = warehouse.stored(self)
        senders = backlog.names("src_call")
        spans = [
            span.widened(self.margin)
            for span in occupied_spans(backlog.arrivals, "sent_first", "sent_last")
        ]
        tracks, *lookups = self.inputs
        tracks_df = tracks.read_periods(
            warehouse, merge_spans(span.widened(self.margin) for span in spans)
        )
        new_df = self.build(
            senders.only(tracks_df), *(lookup.read(warehouse) for lookup in lookups)
        )
        old_df = senders.only(stored.read_periods(spans))
        return replace_rows(
            stored,
            old_df,
            new_df.filter(in_any_span(self.layout.time, spans)),
            self.keys,
        )
