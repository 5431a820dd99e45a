"""Tables that depend on the full history but are maintained incrementally."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from beaconry.functions.time import (
    UNBOUNDED_SPAN,
    DAY,
    WEEK,
    Span,
    floor_to,
    from_micros,
    merge_spans,
    utc,
    in_any_span,
)
from beaconry.operators.differences import checksum
from beaconry.operators.relational import aggregate, union_all
from beaconry.plans.concurrency import run_jobs
from beaconry.plans.inputs import Backlog
from beaconry.plans.repair import ALL_NAMES, NameFilter
from beaconry.plans.tables import Snapshot, follows_feeds
from beaconry.storage.scratch import materialize
from beaconry.storage.table import Layout, StoredTable

if TYPE_CHECKING:
    from beaconry.plans.warehouse import Warehouse


@dataclass(frozen=True, eq=False, kw_only=True)
class IncrementalSnapshot(Snapshot):
    """A snapshot that keeps state in helper tables so it can be updated incrementally.

    Incremental updates track only the feeds. A refresh rebuilds the whole table and forces a rebuild on the next run.
    """

    def refresh(
        self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN, on_demand: bool = False
    ) -> None:
        warehouse.stored(self).replace(
            self.derive(warehouse), {"on_demand": on_demand, "has_helpers": False}
        )

    def take_in(self, warehouse: Warehouse, backlog: Backlog | None) -> None:
        stored = warehouse.stored(self)
        inputs_track_feeds = all(
            follows_feeds(warehouse, source) for source in self.inputs
        )
        if backlog and inputs_track_feeds and stored.progress().get("has_helpers"):
            self.carry_on(warehouse, backlog)
        else:
            self.start_over(warehouse)
            stored.note({"on_demand": False, "has_helpers": inputs_track_feeds})

    def start_over(self, warehouse: Warehouse) -> None:
        """Rebuild the table and its helper tables from the full history."""
        raise NotImplementedError

    def carry_on(self, warehouse: Warehouse, backlog: Backlog) -> None:
        """Process a backlog incrementally. Must be idempotent so that an interrupted run can be retried."""
        raise NotImplementedError


@dataclass(frozen=True, eq=False, kw_only=True)
class RunningState(IncrementalSnapshot):
    """One row per ``src_call``, merged from an aggregate of all closed days and one of the current day.

    ``summarise`` aggregates the inputs, optionally in time buckets of ``width``. ``merge`` combines these aggregates
    by name, and ``present`` converts them to output rows. ``named_by`` lists the name column of each input.

    A late-arriving row can retract a last known value, so it cannot simply be merged in. Closed days are
    therefore also aggregated by week, and a late row triggers a recompute of that week for its name.
    """

    summarise: Callable[..., DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame]
    named_by: tuple[str, ...]

    def start_over(self, warehouse: Warehouse) -> None:
        self._close(
            warehouse, [UNBOUNDED_SPAN], ALL_NAMES, floor_to(warehouse.as_of, DAY)
        )
        self._publish(warehouse)

    def carry_on(self, warehouse: Warehouse, backlog: Backlog) -> None:
        closed_span = Span(end=self._closed(warehouse).progress()["until"])
        today = floor_to(warehouse.as_of, DAY)
        if late_spans := merge_spans(span & closed_span for span in backlog.spans):
            self._close(
                warehouse,
                late_spans,
                backlog.names(*set(self.named_by), span=closed_span),
                closed_span.end,
            )
        if today > closed_span.end:
            self._close(warehouse, [Span(closed_span.end, today)], ALL_NAMES, today)
        self._publish(warehouse)

    def _closed(self, warehouse: Warehouse) -> StoredTable:
        return warehouse.table(f"{self.name}_closed")

    def _close(
        self,
        warehouse: Warehouse,
        spans: Iterable[Span],
        names: NameFilter,
        until: datetime,
    ) -> None:
        """Recompute the weekly aggregates that overlap ``spans`` for ``names``, using rows before ``until``."""
        weekly = warehouse.table(f"{self.name}_weeks", Layout("ts", WEEK))
        closed = self._closed(warehouse)
        periods = merge_spans(span.covering(WEEK) for span in spans)
        recomputed_df = union_all(
            self.summarise(
                *self._rows(warehouse, period & Span(end=until), names), width=WEEK
            )
            for period in periods
        )
        weekly.revise(
            periods,
            recomputed_df,
            lambda stored_df, new_df: new_df.unionByName(names.without(stored_df)),
        )
        unaffected = [names.without(closed.read())] if closed.exists() else []
        closed.replace(
            union_all([self.merge(names.only(weekly.read())), *unaffected]),
            {"until": until.isoformat()},
        )

    def _publish(self, warehouse: Warehouse) -> None:
        closed = self._closed(warehouse)
        current_day_df = self.summarise(
            *self._rows(warehouse, Span(closed.progress()["until"]), ALL_NAMES)
        )
        warehouse.stored(self).replace(
            self.present(self.merge(closed.read().unionByName(current_day_df)))
        )

    def _rows(
        self, warehouse: Warehouse, span: Span, names: NameFilter
    ) -> list[DataFrame]:
        return [
            names.only(source.read(warehouse, span), column)
            for source, column in zip(self.inputs, self.named_by)
        ]


@dataclass(frozen=True, eq=False, kw_only=True)
class RollingWindow(Snapshot):
    """Daily rows computed from each day's scores and those of the ``preceding`` days that have scores.

    ``build`` takes the scores, an entrants table and a predicate on the output days. ``entries`` combines both inputs
    into the rows that the result depends on. A checksum of each day's entries is stored with the table. When it
    changes, that day and all later days whose window includes it are recomputed and committed together.
    """

    preceding: int
    entries: Callable[[DataFrame, DataFrame], DataFrame]
    entrant_columns: tuple[str, ...]

    def affected(self, warehouse: Warehouse, arrivals: Sequence[Span]) -> list[Span]:
        return [span.covering(DAY) for span in arrivals]

    def refresh(
        self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN, on_demand: bool = False
    ) -> None:
        self._carry_forward(warehouse, [UNBOUNDED_SPAN], on_demand)

    def take_in(self, warehouse: Warehouse, backlog: Backlog | None) -> None:
        self._carry_forward(warehouse, self.due(warehouse, backlog), on_demand=False)

    def _carry_forward(
        self, warehouse: Warehouse, spans_to_check: list[Span], on_demand: bool
    ) -> None:
        """Recompute days affected by score changes in ``spans_to_check``. Check all days if the entrants changed."""
        stored, (scores, entrants) = warehouse.stored(self), self.inputs
        entrants_df = (
            entrants.read(warehouse)
            if warehouse.stored(entrants).exists()
            else materialize(entrants.read(warehouse))
        )
        compute_checksums = partial(self._checksums, warehouse, entrants_df)

        def compute_roster_checksum() -> int | None:
            return entrants_df.selectExpr(checksum(self.entrant_columns)).first()[0]

        def rebuild() -> None:
            stored.replace(self.build(scores.read(warehouse), entrants_df))

        checkpoint = stored.progress()
        if "days" not in checkpoint:
            jobs = {
                "days": partial(compute_checksums, [UNBOUNDED_SPAN]),
                "roster": compute_roster_checksum,
                "rows": rebuild,
            }
            results = run_jobs(warehouse.spark, jobs)
            stored.note(
                {
                    "days": results["days"],
                    "roster": results["roster"],
                    "on_demand": on_demand,
                }
            )
            return

        roster_checksum = compute_roster_checksum()
        spans_to_check = (
            spans_to_check
            if roster_checksum == checkpoint["roster"]
            else [UNBOUNDED_SPAN]
        )
        reused_checksums = {
            day: value
            for day, value in checkpoint["days"].items()
            if _whole([day])[0].without(spans_to_check)
        }
        checksums = reused_checksums | compute_checksums(spans_to_check)
        progress = {
            "days": checksums,
            "roster": roster_checksum,
            "on_demand": on_demand,
        }
        days = sorted(checksums)
        stale_days = {day for day, _ in checksums.items() ^ checkpoint["days"].items()}
        input_days = set()
        for day in list(stale_days):
            stale_days.update(days[bisect_right(days, day) :][: self.preceding])
        for day in stale_days:
            input_days.update(
                days[
                    max(bisect_left(days, day) - self.preceding, 0) : bisect_right(
                        days, day
                    )
                ]
            )
        if stale_days:
            df = self.build(
                scores.read_periods(warehouse, _whole(input_days)),
                entrants_df,
                in_any_span("ts", _whole(stale_days)),
            )
            stored.replace_periods(df, _whole(stale_days), progress)
        else:
            stored.note(progress)

    def _checksums(
        self, warehouse: Warehouse, entrants_df: DataFrame, spans: Sequence[Span]
    ) -> dict[str, int]:
        entries_df = self.entries(
            self.inputs[0].read_periods(warehouse, spans), entrants_df
        )
        daily_checksums = aggregate(
            entries_df, ["unix_micros(ts)"], checksum(entries_df.columns)
        ).collect()
        return {
            from_micros(day).date().isoformat(): value for day, value in daily_checksums
        }


def _whole(days: Iterable[str]) -> list[Span]:
    return merge_spans(Span(day, utc(day) + DAY) for day in days)
