"""Change event tables, updated incrementally and repaired per callsign (sender or station).

A checkpoint is the detector's state for a callsign after its latest processed row. Every run writes one for each
callsign it processed. A late row triggers a replay of only its own callsign from the last checkpoint before it,
which invalidates the later checkpoints. Old checkpoints are pruned so that their spacing grows with age. A
callsign therefore keeps a few dozen at most, and a replay goes back only a small multiple of the row's lateness.
A bulk load writes no intermediate checkpoints, so a long replay writes one shortly before its late row to
shorten the next replay.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from beaconry.analytics.changes import select_change_events, build_next_state
from beaconry.functions.time import (
    UNBOUNDED_SPAN,
    MIN_TIMESTAMP,
    DAY,
    EPOCH,
    MAX_TIMESTAMP,
    HOUR,
    MICROSECOND,
    Span,
    from_micros,
    merge_spans,
    to_micros,
    in_any_span,
)
from beaconry.operators.relational import aggregate, skew_join, union_all
from beaconry.operators.upsert import OnConflict, upsert
from beaconry.plans.inputs import FeedOffset, occupied_spans
from beaconry.plans.repair import NameFilter, replace_rows
from beaconry.plans.tables import Table
from beaconry.storage.scratch import materialize, stage
from beaconry.storage.table import Layout, Progress, StoredTable

if TYPE_CHECKING:
    from beaconry.plans.warehouse import Warehouse

RUNS_BETWEEN_THINNING = 24
# A long replay writes a checkpoint this far before its first late row.
CHECKPOINT_LEAD_TIME = DAY

# The history is append-only. With hourly partitions, a late batch would leave 24 times as many files to reread.
_HISTORY_LAYOUT = Layout("ts", DAY, order=("src_call", "ts"), presorted=True)

ReadPeriods = Callable[[list[Span]], DataFrame]

# A checkpoint covers its callsign's rows up to and including ``seen_until``. ``resumed`` is the
# ``seen_until`` of the checkpoint that its ``run`` started from. Both times are in microseconds.
_CHECKPOINT_COLUMNS = ("seen_until", "resumed", "run")
_OUTSET, _NEVER = (
    f"{to_micros(timestamp - EPOCH)}L" for timestamp in (MIN_TIMESTAMP, MAX_TIMESTAMP)
)


@dataclass(frozen=True, eq=False, kw_only=True)
class ChangeLog(Table):
    """A table of events produced by a stateful detector that processes one feed in time order.

    Checkpoints are stored together with the progress metadata. They are written after the events,
    so an interrupted run can simply be retried. ``reads`` lists the feed columns that the detector
    uses, and ``concerns`` is the predicate for the rows that it processes.
    """

    reads: tuple[str, ...]
    concerns: str
    on_conflict: OnConflict
    keys = ("src_call", "ts")

    def memory(self, warehouse: Warehouse) -> StoredTable:
        return warehouse.table(f"{self.name}_memory")

    def history(self, warehouse: Warehouse) -> StoredTable:
        """Return the table of rows streamed so far, if the stream retains them to handle late data."""
        return warehouse.table(f"{self.name}_history", _HISTORY_LAYOUT)

    def derive(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> DataFrame:
        return select_change_events(super().derive(warehouse)).filter(
            span.condition("ts")
        )

    def refresh(self, warehouse: Warehouse, span: Span = UNBOUNDED_SPAN) -> int:
        return self.advance(warehouse, interval=None, until=span.end)

    def aftermath(
        self, warehouse: Warehouse, arrivals: Sequence[Span], revision: int
    ) -> list[Span]:
        if warehouse.stored(self).exists():
            return super().aftermath(warehouse, arrivals, revision)
        return [Span(span.start) for span in arrivals]

    def advance(
        self,
        warehouse: Warehouse,
        interval: timedelta | None = DAY,
        until: datetime = MAX_TIMESTAMP,
    ) -> int:
        """Process late rows and the feed's next ``interval``, or all remaining rows if that is ``None``.

        The interval starts at the next unprocessed row, skipping any gap. Returns the number of rows written.
        """
        (feed,), event_table = self.inputs, warehouse.stored(self)
        progress = self.memory(warehouse).progress()
        current_offset = feed.mark(warehouse)
        processed_span = Span(end=progress.get("until", MIN_TIMESTAMP))
        committed_offset = FeedOffset(*progress.get("mark", current_offset))
        late_spans = (
            []
            if current_offset == committed_offset
            else merge_spans(
                span & processed_span
                for span in feed.arrived_since(warehouse, committed_offset)
            )
        )
        next_span = _next_interval(
            feed.read(warehouse, Span(processed_span.end, until)),
            processed_span.end,
            interval,
        )
        if next_span.is_empty and not late_spans:
            if not event_table.exists():
                event_table.replace(self.derive(warehouse).limit(0))
            return 0

        rows = feed.read(warehouse, next_span)
        checkpoints = self._points(warehouse)
        replay_starts = None
        replay_spans = []
        if late_spans:
            replay_starts = stage(
                _find_replay_starts(
                    feed.arrivals(warehouse, committed_offset).filter(
                        processed_span.condition("ts_first")
                    ),
                    checkpoints,
                )
            )
            replay_starts = self._approach(
                warehouse, partial(feed.read_periods, warehouse), replay_starts
            )
            replay_rows, replay_spans = _read_replay_rows(
                partial(feed.read_periods, warehouse),
                replay_starts,
                late_spans,
                processed_span,
            )
            rows = rows.unionByName(replay_rows)
            checkpoints = _checkpoints_before(self._points(warehouse), replay_starts)
        prior_state = (
            None
            if checkpoints is None
            else materialize(_latest_checkpoints(checkpoints))
        )
        detected = self._detect(rows, prior_state)
        if prior_state is not None:
            rows_written = self._mend(
                event_table,
                detected,
                prior_state,
                replay_starts,
                replay_spans,
                Span(processed_span.end),
            )
        elif event_table.exists():
            rows_written = replace_rows(
                event_table,
                event_table.read(),
                select_change_events(detected),
                self.keys,
            )
        else:
            rows_written = event_table.upsert(
                select_change_events(detected), self.keys, self.on_conflict
            )
        self._remember(
            warehouse,
            detected,
            prior_state,
            {"mark": current_offset, "until": next_span.end.isoformat()},
        )
        return rows_written

    def absorb(self, warehouse: Warehouse, rows: DataFrame, progress: Progress) -> int:
        """Process in-order feed rows, which must be newer than all previous rows for their callsign."""
        checkpoints = self._points(warehouse)
        prior_state = (
            None
            if checkpoints is None
            else materialize(_latest_checkpoints(checkpoints))
        )
        detected = self._detect(rows, prior_state)
        rows_written = warehouse.stored(self).upsert(
            select_change_events(detected),
            self.keys,
            self.on_conflict,
            cheap_to_reread=True,
        )
        self._remember(warehouse, detected, prior_state, progress)
        return rows_written

    def absorb_any(
        self, warehouse: Warehouse, rows: DataFrame, progress: Progress
    ) -> int:
        """Process feed rows that may be arbitrarily late. They must already be in the :meth:`history` table."""
        checkpoints = self._points(warehouse)
        replay_starts = (
            None
            if checkpoints is None
            else stage(
                _find_replay_starts(
                    rows.selectExpr("src_call", "ts AS ts_first"), checkpoints
                )
            )
        )
        if replay_starts is None or replay_starts.filter("is_rewound").isEmpty():
            return self.absorb(warehouse, rows, progress)
        history = self.history(warehouse)
        replay_starts = self._approach(warehouse, history.read_periods, replay_starts)
        replay_rows, replay_spans = _read_replay_rows(
            history.read_periods,
            replay_starts,
            occupied_spans(rows, "ts"),
            UNBOUNDED_SPAN,
        )
        prior_state = materialize(
            _latest_checkpoints(
                _checkpoints_before(self._points(warehouse), replay_starts)
            )
        )
        detected = self._detect(replay_rows, prior_state)
        # An interrupted batch is retried with the same rows, so it leaves no other uncommitted events to clean up.
        rows_written = self._mend(
            warehouse.stored(self),
            detected,
            prior_state,
            replay_starts,
            replay_spans,
            unsettled=Span(MAX_TIMESTAMP),
        )
        self._remember(warehouse, detected, prior_state, progress)
        return rows_written

    def _approach(
        self, warehouse: Warehouse, read_periods: ReadPeriods, replay_starts: DataFrame
    ) -> DataFrame:
        """Write an intermediate checkpoint at each callsign's ``halt``, if set, and return the updated replay starts.

        The range before ``halt`` has no late rows, so its events are unchanged and no checkpoints are invalidated.
        """
        long_replays = replay_starts.filter("halt IS NOT NULL")
        start_micros, end_micros = long_replays.selectExpr(
            "min(start)", "max(halt)"
        ).first()
        if start_micros is None:
            return replay_starts
        callsign_filter = NameFilter.of(long_replays.select("src_call"))
        rows = read_periods(
            [Span(from_micros(start_micros), from_micros(end_micros))]
        ).filter(callsign_filter.hint())
        catch_up_rows = skew_join(rows, long_replays, ["src_call"], "inner").filter(
            "unix_micros(ts) BETWEEN start AND halt - 1"
        )
        prior_state = materialize(
            _latest_checkpoints(
                _checkpoints_before(
                    callsign_filter.only(self._points(warehouse)), long_replays
                )
            )
        )
        # Stage the rows: the detector scans them several times, and they may be a small fraction of their days' data.
        detected = self._detect(stage(catch_up_rows.select(rows.columns)), prior_state)
        checkpoints = build_next_state(detected, prior_state)
        state_table = self.memory(warehouse)
        state_table.append(
            checkpoints.selectExpr(
                "*", f"{_NEVER} AS resumed", f"{state_table.progress()['run']}L AS run"
            )
        )
        return replay_starts.selectExpr(
            "src_call", "is_rewound", "coalesce(halt, start) AS start"
        )

    def _mend(
        self,
        event_table: StoredTable,
        detected: DataFrame,
        prior_state: DataFrame,
        replay_starts: DataFrame | None,
        replay_spans: list[Span],
        unsettled: Span,
    ) -> int:
        """Replace events from each callsign's checkpoint onward, and any an interrupted run left in ``unsettled``."""
        affected_state = prior_state.join(
            detected.filter("latest IS NOT NULL"), "src_call", "semi"
        ).drop(*_CHECKPOINT_COLUMNS)
        # Restore the events of checkpointed rows to their values at the checkpoint, before later rows updated them.
        new_events = upsert(
            affected_state.filter("event IS NOT NULL"),
            select_change_events(detected),
            self.keys,
            self.on_conflict,
        )
        lower_bounds = [
            affected_state.selectExpr("src_call", "unix_micros(ts) AS start"),
            *([] if replay_starts is None else [replay_starts]),
        ]
        stored_events = event_table.read_periods(
            [*replay_spans, unsettled, *self.layout.periods_of(affected_state)]
        )
        old_events = skew_join(
            stored_events,
            aggregate(union_all(lower_bounds), ["src_call"], "min(start) AS start"),
            ["src_call"],
        )
        old_events = old_events.filter(
            f"unix_micros(ts) >= start OR {unsettled.condition('ts')}"
        )
        return replace_rows(
            event_table, old_events, new_events.drop("written"), self.keys
        )

    def _detect(self, rows: DataFrame, prior_state: DataFrame | None) -> DataFrame:
        detected = self.build(
            rows,
            (
                None
                if prior_state is None
                else prior_state.drop("event", *_CHECKPOINT_COLUMNS)
            ),
        )
        # The detector outputs few rows, so rebalance to avoid writing one small file per task.
        return materialize(detected.hint("rebalance"))

    def _points(self, warehouse: Warehouse) -> DataFrame | None:
        state_table = self.memory(warehouse)
        return _valid_checkpoints(state_table.read()) if state_table.exists() else None

    def _remember(
        self,
        warehouse: Warehouse,
        detected: DataFrame,
        prior_state: DataFrame | None,
        progress: Progress,
    ) -> None:
        """Write a checkpoint for each callsign that had rows in this run."""
        state_table = self.memory(warehouse)
        checkpoints = build_next_state(detected, prior_state)
        resumed_expr = _OUTSET
        if prior_state is not None:
            checkpoints = checkpoints.join(
                aggregate(prior_state, ["src_call"], "max(seen_until) AS former"),
                "src_call",
                "left",
            )
            resumed_expr = f"coalesce(former, {_OUTSET})"
        run_number = state_table.progress().get("run", 0) + 1
        checkpoints = checkpoints.selectExpr(
            "*", f"{resumed_expr} AS resumed", f"{run_number}L AS run"
        ).drop("former")
        if run_number % RUNS_BETWEEN_THINNING or not state_table.exists():
            state_table.append(checkpoints, {**progress, "run": run_number})
        else:
            state_table.replace(
                _prune_checkpoints(
                    _valid_checkpoints(state_table.read().unionByName(checkpoints))
                ),
                {**progress, "run": run_number},
            )


def _next_interval(
    pending_rows: DataFrame, start: datetime, interval: timedelta | None
) -> Span:
    min_micros, max_micros = pending_rows.selectExpr(
        "unix_micros(min(ts))", "unix_micros(max(ts))"
    ).first()
    if min_micros is None:
        return Span(start, start)
    end = from_micros(max_micros) + MICROSECOND
    return Span(
        start, end if interval is None else min(end, from_micros(min_micros) + interval)
    )


def _find_replay_starts(late_arrivals: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Return the replay ``start`` for each callsign with late rows.

    ``is_rewound`` is true unless the late rows are newer than all of the callsign's processed rows. If the
    replay starts long before the first late row, ``halt`` is the time for an intermediate checkpoint.
    """
    checkpoint_time_expr = f"IF(start < first_late - {to_micros(2 * CHECKPOINT_LEAD_TIME)}L, first_late - {to_micros(CHECKPOINT_LEAD_TIME)}L, NULL) AS halt"
    first_late_times = aggregate(
        late_arrivals, ["src_call"], "unix_micros(min(ts_first)) AS first_late"
    )
    return aggregate(
        first_late_times.join(checkpoints, "src_call", "left"),
        ["src_call", "first_late"],
        "any(seen_until >= first_late) IS TRUE AS is_rewound",
        f"coalesce(max(seen_until) FILTER (WHERE seen_until < first_late) + 1, {_OUTSET}) AS resume",
    ).selectExpr(
        "src_call",
        "is_rewound",
        "IF(is_rewound, resume, first_late) AS start",
        checkpoint_time_expr,
    )


def _read_replay_rows(
    read_periods: ReadPeriods,
    replay_starts: DataFrame,
    late_spans: list[Span],
    processed_span: Span,
) -> tuple[DataFrame, list[Span]]:
    """Return the historical rows from each callsign's ``start`` onward, and the spans that contain them."""
    rewound = replay_starts.filter("is_rewound")
    (earliest_start,) = rewound.selectExpr("min(start)").first()
    spans = (
        late_spans
        if earliest_start is None
        else merge_spans(
            [*late_spans, Span(from_micros(earliest_start)) & processed_span]
        )
    )
    rows = read_periods(spans).filter(
        f"{in_any_span('ts', late_spans)} OR {NameFilter.of(rewound.select('src_call')).hint()}"
    )
    return (
        skew_join(rows, replay_starts, ["src_call"], "inner")
        .filter("unix_micros(ts) >= start")
        .select(rows.columns),
        spans,
    )


def _checkpoints_before(checkpoints: DataFrame, replay_starts: DataFrame) -> DataFrame:
    return (
        checkpoints.join(replay_starts, "src_call", "left")
        .filter("(seen_until < start) IS NOT FALSE")
        .select(checkpoints.columns)
    )


def _valid_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Filter out checkpoints invalidated by a later run that resumed from an earlier time."""
    later_runs_window = "PARTITION BY src_call ORDER BY run DESC RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return _filter_by_window(
        checkpoints,
        f"(seen_until <= min(resumed) OVER ({later_runs_window})) IS NOT FALSE",
    )


def _latest_checkpoints(checkpoints: DataFrame, *extra_keys: str) -> DataFrame:
    return _filter_by_window(
        checkpoints,
        f"seen_until = max(seen_until) OVER (PARTITION BY {', '.join(['src_call', *extra_keys])})",
    )


def _prune_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Keep one checkpoint per hour for a callsign's last hour, one per two hours for the previous two, and so on."""
    age_hours = f"(max(seen_until) OVER (PARTITION BY src_call) - seen_until) / {to_micros(HOUR)}"
    with_spacing = checkpoints.selectExpr(
        "*", f"shiftleft({to_micros(HOUR)}L, int(log2({age_hours} + 1))) AS spacing"
    )
    return _latest_checkpoints(
        with_spacing, "spacing", "seen_until - pmod(seen_until, spacing)"
    ).drop("spacing")


def _filter_by_window(df: DataFrame, window_condition: str) -> DataFrame:
    return (
        df.selectExpr("*", f"{window_condition} AS is_kept")
        .filter("is_kept")
        .drop("is_kept")
    )
