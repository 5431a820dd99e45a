"""Detect changes in the attributes that stations and senders report about themselves.

Processing the history in a single batch or incrementally produces the same events. Each detector
takes a batch of raw rows and the ``previous_state`` saved by the preceding batch. In its output,
rows with an ``event`` code are change events, and rows flagged ``remembered`` form the next
state. If a source had new rows, one of its state rows holds their last timestamp in ``latest``.
The event code is a bitmask of the flags below; 0 marks a source's first observation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from beaconry.functions.beacons import (
    COORDINATES,
    FROM_KNOWN_AIRCRAFT,
    FROM_STATION,
    HAS_LOCATION,
)
from beaconry.operators.relational import aggregate, evaluate_once, max_by_exprs
from beaconry.operators.sequences import assign_slices, with_context

REBOOTED = 1
SERVER_CHANGED = 2
VERSION_CHANGED = 4
PLATFORM_CHANGED = 8
ALTITUDE_CHANGED, LOCATION_CHANGED = 1, 2
SETTING_FLAGS = {
    "address_type": 1,
    "aircraft_type": 2,
    "is_stealth": 4,
    "is_notrack": 8,
    "address": 16,
}
VERSION_FLAGS = {
    "software_version": 32,
    "hardware_version": 64,
    "original_address": 128,
}

# The feed columns that each detector reads.
_HEADER_COLUMNS = ("ts", "src_call", "dst_call", "receiver")
STATUS_INPUT_COLUMNS = (*_HEADER_COLUMNS, "version", "platform", "senders_messages")
MOVE_INPUT_COLUMNS = (*_HEADER_COLUMNS, "altitude", "location")
CONFIGURATION_INPUT_COLUMNS = (*_HEADER_COLUMNS, *SETTING_FLAGS, *VERSION_FLAGS)


def select_change_events(detected: DataFrame) -> DataFrame:
    return detected.filter("event IS NOT NULL").drop("remembered", "latest")


def build_next_state(
    detected: DataFrame, previous_state: DataFrame | None
) -> DataFrame:
    """Return the state rows of sources with new data, with a ``seen_until`` high-water mark in microseconds.

    Detectors ignore ``seen_until`` and each row's current ``event`` code when they read the state back.
    """
    seen_until = "unix_micros(max(latest) OVER (PARTITION BY src_call)) AS seen_until"
    next_state = detected.filter("remembered").selectExpr(
        "* EXCEPT (remembered, latest)", seen_until
    )
    next_state = next_state.filter("seen_until IS NOT NULL")
    if previous_state is None:
        return next_state
    previous_events = previous_state.selectExpr(
        "src_call", "ts", "event AS former_event"
    )
    return next_state.join(previous_events, ["src_call", "ts"], "left").selectExpr(
        "* EXCEPT (event, former_event)", "greatest(event, former_event) AS event"
    )


def station_status_changes(
    statuses: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Detect station reboots and changes of server, software version and platform.

    Each event includes the peak message counter reached before the station's next event. The
    latest event is kept as state and re-emitted whenever that counter increases.
    """
    heartbeats = statuses.filter(
        f"{FROM_STATION} AND version IS NOT NULL AND platform IS NOT NULL"
    ).selectExpr(
        "src_call",
        "ts",
        "receiver",
        "version",
        "platform",
        "coalesce(senders_messages, 0) AS senders_messages",
    )
    columns = ("receiver", "version", "platform", "senders_messages")
    df, window = with_context(
        _build_observations(heartbeats, columns, previous_state),
        ["src_call"],
        ["ts"],
        before=1,
        after=1,
    )
    status_struct = f"struct({', '.join(columns)})"
    with_neighbours = df.selectExpr(
        "*",
        f"lag({status_struct}) OVER {window} AS previous",
        f"{status_struct} AS this",
        f"lead({status_struct}) OVER {window} AS following",
    )
    # A session runs from one event to the heartbeat before the next; its counter never decreases.
    is_session_end = " OR ".join(
        ["following IS NULL", *_status_change_conditions("this", "following").values()]
    )
    end_struct = "struct(senders_messages AS peak, following IS NULL AS is_open, IF(recalled, NULL, ts) AS new_ts)"
    session_boundaries = with_neighbours.filter("own").selectExpr(
        "src_call",
        "ts",
        "slice",
        *columns,
        "recalled",
        evaluate_once(
            event=_event_code_expr(_status_change_conditions("previous", "this")),
            ending=f"IF({is_session_end}, {end_struct}, NULL)",
        ),
    )
    # Most sessions start and end in the same slice. Only unmatched boundaries (at most two per slice)
    # are sorted per station; all other rows stay partitioned by slice.
    matched = session_boundaries.filter(
        "event IS NOT NULL OR ending IS NOT NULL"
    ).selectExpr(
        "* EXCEPT (ending)",
        f"coalesce(ending, lead(ending) OVER {window}) AS ending",
        f"event IS NOT NULL OR lag(ts) OVER {window} IS NULL AS is_needed",
    )
    cross_slice_window = "(PARTITION BY src_call, IF(event IS NULL OR ending IS NULL, NULL, slice) ORDER BY ts)"
    return (
        matched.filter("is_needed")
        .selectExpr(
            "* EXCEPT (ending)",
            f"coalesce(ending, lead(ending) OVER {cross_slice_window}) AS ending",
        )
        .filter("event IS NOT NULL")
        .selectExpr(
            "src_call",
            "ts",
            "receiver",
            "version",
            "platform",
            "ending.peak AS senders_messages",
            "IF(recalled AND ending.peak = senders_messages, NULL, event) AS event",
            "ending.is_open AS remembered",
            "IF(ending.is_open, ending.new_ts, NULL) AS latest",
        )
    )


def _status_change_conditions(old: str, new: str) -> dict[int, str]:
    return {
        REBOOTED: f"{new}.senders_messages < {old}.senders_messages",
        SERVER_CHANGED: f"{new}.receiver <> {old}.receiver",
        VERSION_CHANGED: f"{new}.version <> {old}.version",
        PLATFORM_CHANGED: f"{new}.platform <> {old}.platform",
    }


def station_moves(
    positions: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Detect any change in a station's altitude or location, however small. Its last beacon is kept as state."""
    beacons = positions.selectExpr("*", *COORDINATES).filter(
        f"{FROM_STATION} AND altitude IS NOT NULL AND {HAS_LOCATION}"
    )
    columns = ("altitude", "lon", "lat")
    df, window = with_context(
        _build_observations(beacons, columns, previous_state),
        ["src_call"],
        ["ts"],
        before=1,
        after=1,
    )
    event_expr = _event_code_expr(
        {
            ALTITUDE_CHANGED: "altitude <> previous.altitude",
            LOCATION_CHANGED: "lon <> previous.lon OR lat <> previous.lat",
        }
    )
    with_neighbours = df.selectExpr(
        "*",
        f"lag(struct({', '.join(columns)})) OVER {window} AS previous",
        f"lead(ts) OVER {window} IS NULL AS remembered",
    )
    return _detect_state_changes(
        with_neighbours,
        columns,
        f"IF(recalled, NULL, {event_expr})",
        is_last="remembered",
    )


def sender_reconfigurations(
    positions: DataFrame, previous_state: DataFrame | None = None
) -> DataFrame:
    """Detect changes in a sender's settings and versions.

    A new setting counts only if the two preceding beacons agree and the next beacon confirms it, so a
    single corrupted beacon is ignored. Versions are rarely sent and are forward-filled as a group into
    beacons that have none. The last three beacons are kept as state, since the last may still be confirmed.
    """
    columns = (*SETTING_FLAGS, *VERSION_FLAGS)
    settings = ", ".join(SETTING_FLAGS)
    versions = ", ".join(VERSION_FLAGS)
    beacons = _build_observations(
        positions.filter(FROM_KNOWN_AIRCRAFT), columns, previous_state
    ).selectExpr(
        "src_call",
        "ts",
        "slice",
        "recalled",
        f"struct({settings}) AS settings",
        f"IF(coalesce({versions}) IS NULL, NULL, struct({versions})) AS versions",
    )
    beacons = _drop_unchanged_beacons(beacons)
    df, window = with_context(
        beacons,
        ["src_call"],
        ["ts"],
        before=2,
        after=3,
        latest_where="versions IS NOT NULL",
    )
    candidates = (
        df.selectExpr(
            "*",
            f"lag(settings, 2) OVER {window} AS earlier",
            f"lag(settings) OVER {window} AS previous",
            f"lead(settings) OVER {window} AS following",
            f"lag(versions) IGNORE NULLS OVER {window} AS known",
            f"lead(ts, 3) OVER {window} IS NULL AS remembered",
        )
        .selectExpr("* EXCEPT (versions)", "coalesce(versions, known) AS versions")
        .filter(
            "remembered OR previous.address_type IS NULL OR previous <> settings OR NOT versions <=> known"
        )
        .selectExpr("*", "settings.*", "versions.*")
    )
    conditions = {
        flag: f"earlier.{name} = previous.{name} AND previous.{name} <> {name} AND {name} = following.{name}"
        for name, flag in SETTING_FLAGS.items()
    } | {
        flag: f"{name} IS NOT NULL AND NOT {name} <=> known.{name}"
        for name, flag in VERSION_FLAGS.items()
    }
    # A null address type resets the history. Beacons restored from state are re-evaluated only for confirmation.
    event_expr = f"""CASE
        WHEN previous.address_type IS NULL THEN IF(recalled, NULL, 0S)
        WHEN earlier.address_type IS NOT NULL AND NOT (recalled AND following IS NULL) THEN {_event_code_expr(conditions)}
    END"""
    return _detect_state_changes(
        candidates, columns, event_expr, is_last="following IS NULL"
    )


def _drop_unchanged_beacons(beacons: DataFrame) -> DataFrame:
    """Drop beacons that have no new versions and lie inside a run of identical settings (most of the input).

    They neither trigger nor affect events. Two beacons are kept at each end of a run, and three at the end of a slice.
    """
    window = "(PARTITION BY slice, src_call ORDER BY ts)"
    conditions = [
        "settings.address_type IS NOT NULL",
        f"lead(ts, 3) OVER {window} IS NOT NULL",
        *(
            f"settings <=> {func}(settings, {offset}) OVER {window}"
            for func in ("lag", "lead")
            for offset in (1, 2)
        ),
        f"(versions IS NULL OR versions <=> lag(versions) IGNORE NULLS OVER {window})",
    ]
    return (
        beacons.selectExpr("*", f"{' AND '.join(conditions)} AS repeats")
        .filter("NOT repeats")
        .drop("repeats")
    )


def _build_observations(
    df: DataFrame, columns: Sequence[str], previous_state: DataFrame | None
) -> DataFrame:
    """Union new rows with the ``recalled`` state and deduplicate by source and timestamp, keeping the greatest row."""
    observations = df.selectExpr("ts", "src_call", *columns, "false AS recalled")
    if previous_state is not None:
        observations = observations.unionByName(
            previous_state.selectExpr("*", "true AS recalled")
        )
    # Duplicate timestamps are rare, so map-side aggregation gains nothing. After the shuffle, one sort is enough.
    sliced = assign_slices(observations, ["src_call"], "ts", raw=df).repartition(
        "slice", "src_call"
    )
    return aggregate(
        sliced, ["slice", "src_call", "ts", "recalled"], *max_by_exprs(columns)
    )


def _event_code_expr(conditions: Mapping[int, str]) -> str:
    """Build the event code SQL: 0 without a ``previous`` row, else the sum of matching flags (null if none match)."""
    bitmask = " + ".join(
        f"IF({condition}, {flag}, 0)" for flag, condition in conditions.items()
    )
    return f"smallint(IF(previous IS NULL, 0, nullif({bitmask}, 0)))"


def _detect_state_changes(
    df: DataFrame, columns: Sequence[str], event_expr: str, is_last: str
) -> DataFrame:
    latest = f"IF({is_last} AND NOT recalled, ts, NULL) AS latest"
    detected = df.filter("own").selectExpr(
        "src_call",
        "ts",
        *columns,
        evaluate_once(event=event_expr),
        "remembered",
        latest,
    )
    return detected.filter("event IS NOT NULL OR remembered")
