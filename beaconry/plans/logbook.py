"""Update the logbook incrementally, recomputing only the days on which a sender's movements may have changed.

An entry pairs a movement with the next one, which can be years later. A small index of each
sender's flying days identifies the adjacent ones, so no other days need to be scanned.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame

from beaconry.functions.time import DAY, bucket, shift_timestamp, in_any_span
from beaconry.operators.differences import diff_rows
from beaconry.operators.relational import aggregate, union_all
from beaconry.plans.concurrency import run_jobs
from beaconry.plans.continued import IncrementalSnapshot
from beaconry.plans.inputs import Backlog
from beaconry.storage.scratch import materialize
from beaconry.storage.table import Layout, StoredTable

if TYPE_CHECKING:
    from beaconry.plans.warehouse import Warehouse

_SENDER_DAY_KEYS = ["src_call", "day"]
_DAY_LAYOUT = Layout("day", DAY)


@dataclass(frozen=True, eq=False, kw_only=True)
class Logbook(IncrementalSnapshot):
    """Logbook entries that ``build`` derives from its only input, the stored movements."""

    def calendar(self, warehouse: Warehouse) -> StoredTable:
        """Return the flying-day index: one row per sender with the ``days`` on which it has movements."""
        return warehouse.table("flying_days")

    def start_over(self, warehouse: Warehouse) -> None:
        lookups = self.inputs[0].lookups_used(warehouse)
        movements = self.inputs[0].read(warehouse)
        flying_days = aggregate(
            movements,
            ["src_call"],
            f"collect_set({bucket('receiver_ts', DAY)}) AS days",
        )
        tables = {
            warehouse.stored(self): self.build(movements),
            self.calendar(warehouse): flying_days,
        }
        run_jobs(
            warehouse.spark,
            {table: partial(table.replace, df) for table, df in tables.items()},
        )
        warehouse.stored(self).note({"lookups": lookups})

    def carry_on(self, warehouse: Warehouse, backlog: Backlog) -> None:
        (movements,) = self.inputs
        if warehouse.stored(self).progress().get("lookups") != movements.lookups_used(
            warehouse
        ):
            self.start_over(warehouse)
            return
        if not backlog.spans:
            return
        bounds = (
            shift_timestamp("sent_first", -movements.margin),
            shift_timestamp("sent_last", movements.margin),
        )
        day_expr = f"explode(array_compact(array({', '.join(bucket(bound, DAY) for bound in bounds)}))) AS day"
        changed_days = backlog.arrivals.selectExpr("src_call", day_expr).distinct()
        self.pair_again(
            warehouse,
            changed_days,
            movements.read_periods(warehouse, _DAY_LAYOUT.periods_of(changed_days)),
        )

    def pair_again(
        self, warehouse: Warehouse, changed_days: DataFrame, movements_df: DataFrame
    ) -> None:
        """Recompute the entries for each sender's ``changed_days`` and the flying day before each.

        ``movements_df`` must include the current movements for the changed days.
        """
        logbook = warehouse.stored(self)
        movements = warehouse.stored(self.inputs[0])
        changed_days = materialize(changed_days)
        movements_df = movements_df.selectExpr("*", _day_bucket("receiver_ts")).join(
            changed_days, _SENDER_DAY_KEYS, "semi"
        )
        adjacent_days = materialize(
            changed_days.join(
                _update_calendar(self.calendar(warehouse), changed_days, movements_df),
                "src_call",
            ).selectExpr(
                *_SENDER_DAY_KEYS,
                "array_max(filter(days, other -> other < day)) AS previous",
                "array_min(filter(days, other -> other > day)) AS following",
            )
        )
        stale_days = adjacent_days.selectExpr(
            "src_call", "explode(array_compact(array(previous, day))) AS day"
        )
        if movements.exists():
            context_days = adjacent_days.selectExpr(
                "src_call", "explode(array_compact(array(previous, following))) AS day"
            )
            stored_df = movements.read_periods(
                _DAY_LAYOUT.periods_of(context_days)
            ).selectExpr("*", _day_bucket("receiver_ts"))
            movements_df = movements_df.unionByName(
                stored_df.join(
                    context_days.join(changed_days, _SENDER_DAY_KEYS, "anti"),
                    _SENDER_DAY_KEYS,
                    "semi",
                )
            )

        def filter_to_stale_days(df: DataFrame) -> DataFrame:
            return (
                df.selectExpr("*", _day_bucket("event_ts"))
                .join(stale_days, _SENDER_DAY_KEYS, "semi")
                .select(df.columns)
            )

        new_entries = filter_to_stale_days(self.build(movements_df))
        if not logbook.exists():
            logbook.replace(new_entries)
            return
        new_entries = materialize(new_entries)
        old_entries = filter_to_stale_days(
            logbook.read_periods(_DAY_LAYOUT.periods_of(stale_days))
        )
        if periods := _DAY_LAYOUT.periods_of(
            find_changed_days(old_entries, new_entries, "event_ts")
        ):
            combine = partial(exchanged, stale_days, _day_bucket("event_ts"))
            logbook.revise(
                periods, new_entries.filter(in_any_span("event_ts", periods)), combine
            )


def exchanged(
    parts: DataFrame, bucket_expr: str, stored_df: DataFrame, new_df: DataFrame
) -> DataFrame:
    """Replace the stored rows that match the (sender, time bucket) keys in ``parts`` with ``new_df``."""
    retained_df = stored_df.selectExpr("*", bucket_expr).join(
        parts, parts.columns, "anti"
    )
    return new_df.unionByName(retained_df.select(new_df.columns))


def find_changed_days(before: DataFrame, after: DataFrame, time_col: str) -> DataFrame:
    return (
        diff_rows(before, after)
        .selectExpr("src_call", _day_bucket(time_col))
        .distinct()
    )


def _day_bucket(time_col: str) -> str:
    return f"{bucket(time_col, DAY)} AS day"


def _update_calendar(
    calendar: StoredTable, changed_days: DataFrame, movements_df: DataFrame
) -> DataFrame:
    existing = [calendar.read()] if calendar.exists() else []
    dfs = [
        changed_days.toDF("src_call", "changed"),
        movements_df.select(*_SENDER_DAY_KEYS),
        *existing,
    ]
    old_days_expr = "flatten(collect_list(days))" if existing else "array()"
    days_expr = f"array_union(array_except({old_days_expr}, collect_set(changed)), collect_set(day)) AS days"
    calendar.replace(aggregate(union_all(dfs), ["src_call"], days_expr))
    return calendar.read()
