"""Streaming logbook that is incrementally corrected when late beacons arrive.

A late beacon can create, update or invalidate events of any age, but only within one minute of its
own timestamp. Track points are therefore persisted, and each micro-batch reruns event detection only
for the track slices it affects. When a sender's movements change for a day, they are re-paired with
the movements of that sender's adjacent flying days, which are looked up in a small index.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from beaconry.analytics import takeoffs
from beaconry.functions.time import DAY, HOUR, Span, bucket
from beaconry.operators.sequences import FIXED_SLICE, SlicedRows, slices_within
from beaconry.plans import catalog
from beaconry.plans.concurrency import run_jobs
from beaconry.plans.logbook import find_changed_days, exchanged
from beaconry.plans.warehouse import Warehouse
from beaconry.storage.scratch import materialize
from beaconry.storage.table import Layout, StoredTable
from beaconry.streaming.batches import Batch, start

_TRACK_SLICE_KEY = ["src_call", "slice"]


def follow_logbook(
    warehouse: Warehouse, positions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains take-off events, movements and the logbook. Batches may arrive out of order."""
    (airports,) = warehouse.prepare(catalog.AIRPORTS)
    points_table = warehouse.table("track_points", Layout("receiver_ts", DAY, HOUR))
    events, movements, logbook = map(
        warehouse.stored, (catalog.TAKEOFF_EVENTS, catalog.MOVEMENTS, catalog.LOGBOOK)
    )

    def process_batch(batch: Batch) -> None:
        initial_jobs = {
            "keep": partial(
                batch.append_to, points_table, takeoffs.track_points(batch.rows)
            ),
            "touched": partial(_get_affected_slices, batch.rows),
        }
        affected_slices = run_jobs(warehouse.spark, initial_jobs)["touched"]
        spans = Layout("slice", FIXED_SLICE).periods_of(affected_slices)
        detected_events = _recompute_events(points_table, affected_slices, spans)
        replace_slices = partial(
            exchanged, affected_slices, f"{bucket('receiver_ts', FIXED_SLICE)} AS slice"
        )

        def update_movements_and_logbook() -> None:
            days = [span.covering(DAY) for span in spans]
            new_movements = takeoffs.at_airports(detected_events, airports)
            existing_df = (
                movements.read_periods(days)
                if movements.exists()
                else new_movements.limit(0)
            )
            updated_df = materialize(replace_slices(existing_df, new_movements))
            # Write the movements last so that a retried batch detects the same changes.
            catalog.LOGBOOK.pair_again(
                warehouse,
                find_changed_days(existing_df, updated_df, "receiver_ts"),
                updated_df,
            )
            movements.replace_periods(updated_df, days)

        run_jobs(
            warehouse.spark,
            {
                events: partial(events.revise, spans, detected_events, replace_slices),
                logbook: update_movements_and_logbook,
            },
        )

    stream = positions.select(*takeoffs.TRACK_INPUT_COLUMNS)
    return start(
        warehouse,
        catalog.LOGBOOK.name,
        stream,
        process_batch,
        every,
        maintains=[events, movements, logbook],
    )


def _get_affected_slices(positions: DataFrame) -> DataFrame:
    slice_expr = f"{slices_within('receiver_ts', takeoffs.SLICE_OVERLAP)} AS slice"
    return materialize(
        positions.filter(takeoffs.IS_TRACK_POINT)
        .selectExpr("src_call", slice_expr)
        .distinct()
    )


def _recompute_events(
    points_table: StoredTable, affected_slices: DataFrame, spans: list[Span]
) -> DataFrame:
    """Recompute events for the affected track slices, which must lie within ``spans``."""
    sliced_points, window = takeoffs.slice_tracks(
        points_table.read_periods(
            [span.widened(takeoffs.SLICE_OVERLAP) for span in spans]
        )
    )
    # Points are already merged within each batch, so the merge and the detection can share one shuffle.
    affected_points = sliced_points.join(
        affected_slices, _TRACK_SLICE_KEY, "semi"
    ).repartition(*_TRACK_SLICE_KEY)
    merged_points = takeoffs.merge_track_points(
        affected_points, [*_TRACK_SLICE_KEY, "own"]
    )
    return materialize(takeoffs.detect_speed_events(SlicedRows(merged_points, window)))
