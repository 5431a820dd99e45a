"""Time arithmetic in UTC, independent of the session's time zone."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
FIVE_MINUTES = timedelta(minutes=5)
QUARTER_HOUR = timedelta(minutes=15)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MIN_TIMESTAMP = datetime.min.replace(tzinfo=UTC)
MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)


def utc(moment: datetime | str) -> datetime:
    """An aware instant from a datetime or ISO text; a value without zone is read as UTC."""
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def to_micros(length: timedelta) -> int:
    return length // MICROSECOND


def from_micros(count: int) -> datetime:
    return EPOCH + count * MICROSECOND


def floor_to(moment: datetime, width: timedelta) -> datetime:
    return moment - (moment - EPOCH) % width


def ceil_to(moment: datetime, width: timedelta) -> datetime:
    return moment + (EPOCH - moment) % width


def timestamp_literal(moment: datetime) -> str:
    """A timestamp literal."""
    return f"timestamp_micros({to_micros(utc(moment) - EPOCH)})"


def bucket(column: str, width: timedelta) -> str:
    """The start of the tumbling bucket that holds a timestamp."""
    return f"timestamp_micros(unix_micros({column}) - pmod(unix_micros({column}), {to_micros(width)}))"


def shift_timestamp(column: str, offset: timedelta) -> str:
    """A timestamp moved by an exact length of time."""
    return f"timestamp_micros(unix_micros({column}) + {to_micros(offset)})"


def elapsed_micros(start: str, end: str) -> str:
    """Microseconds from one timestamp to another."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def utc_date(column: str) -> str:
    """The calendar day of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({column}) / 86400)))"


def epoch_minutes(column: str) -> str:
    """Whole minutes since 1970."""
    return f"floor(unix_seconds({column}) / 60)"


def format_hh_mm(minutes: str) -> str:
    """A number of minutes as ``HH:MM``, dropping whole days."""
    return f"concat(lpad(pmod({minutes}, 1440) DIV 60, 2, '0'), ':', lpad(pmod({minutes}, 60), 2, '0'))"


@dataclass(frozen=True, order=True)
class Span:
    """The time from ``start`` up to, not including, ``end``. Either side may be left open."""

    start: datetime = MIN_TIMESTAMP
    end: datetime = MAX_TIMESTAMP

    def __post_init__(self) -> None:
        object.__setattr__(self, "start", utc(self.start))
        object.__setattr__(self, "end", utc(self.end))

    def __and__(self, other: Span) -> Span:
        return Span(max(self.start, other.start), min(self.end, other.end))

    @property
    def is_empty(self) -> bool:
        return self.start >= self.end

    def covering(self, width: timedelta) -> Span:
        """The whole buckets that this span touches."""
        return self._moved(
            lambda start: floor_to(start, width), lambda end: ceil_to(end, width)
        )

    def inside(self, width: timedelta) -> Span:
        """The whole buckets that lie within this span."""
        return self._moved(
            lambda start: ceil_to(start, width), lambda end: floor_to(end, width)
        )

    def widened(self, margin: timedelta) -> Span:
        return self._moved(lambda start: start - margin, lambda end: end + margin)

    def steps(self, step: timedelta) -> Iterator[Span]:
        """Consecutive pieces of at most ``step``."""
        if (
            self.start == MIN_TIMESTAMP
            or self.end == MAX_TIMESTAMP
            or step <= timedelta(0)
        ):
            raise ValueError("stepping needs a start, an end and a positive step")
        start = self.start
        while start < self.end:
            yield Span(start, min(start + step, self.end))
            start += step

    def without(self, others: Iterable[Span]) -> list[Span]:
        """The parts of this span that none of the others covers."""
        covered = merge_spans(others)
        starts = [MIN_TIMESTAMP, *(span.end for span in covered)]
        ends = [*(span.start for span in covered), MAX_TIMESTAMP]
        return merge_spans(self & Span(start, end) for start, end in zip(starts, ends))

    def condition(self, column: str) -> str:
        """A predicate that Parquet scans can push down; open sides add no comparison."""
        bounds = (
            [f"{column} >= {timestamp_literal(self.start)}"]
            if self.start != MIN_TIMESTAMP
            else []
        )
        bounds += (
            [f"{column} < {timestamp_literal(self.end)}"]
            if self.end != MAX_TIMESTAMP
            else []
        )
        return f"({' AND '.join(bounds) or 'true'})"

    def _moved(
        self, start: Callable[[datetime], datetime], end: Callable[[datetime], datetime]
    ) -> Span:
        return Span(
            MIN_TIMESTAMP if self.start == MIN_TIMESTAMP else start(self.start),
            MAX_TIMESTAMP if self.end == MAX_TIMESTAMP else end(self.end),
        )


UNBOUNDED_SPAN = Span()


def merge_spans(
    spans: Iterable[Span], bridging: timedelta = timedelta(0)
) -> list[Span]:
    """The same time as sorted spans that neither overlap nor touch, with gaps of up to ``bridging`` closed."""
    merged: list[Span] = []
    for span in sorted(span for span in spans if not span.is_empty):
        if merged and span.start - merged[-1].end <= bridging:
            merged[-1] = Span(merged[-1].start, max(merged[-1].end, span.end))
        else:
            merged.append(span)
    return merged


def in_any_span(column: str, spans: Iterable[Span]) -> str:
    """Whether a timestamp lies in any of the spans."""
    return " OR ".join(span.condition(column) for span in merge_spans(spans)) or "false"
