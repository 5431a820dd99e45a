"""Catalog of all warehouse tables, with their inputs and refresh strategies."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame

from beaconry.analytics import (
    changes,
    confirmations,
    coverage,
    devices,
    flights,
    position_rollups,
    quality,
    ranking,
    receivers,
    senders,
    status_rollups,
    takeoffs,
    terrain,
)
from beaconry.functions.beacons import (
    FROM_AIRCRAFT,
    FROM_KNOWN_AIRCRAFT,
    FROM_STATION,
    STATION_PROTOCOL,
)
from beaconry.functions.time import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MICROSECOND,
    QUARTER_HOUR,
    WEEK,
    Span,
)
from beaconry.operators.raster import Raster
from beaconry.operators.upsert import (
    KEEP_EXISTING,
    REPLACE,
    OnConflict,
    keep_column_max,
    replace_columns,
)
from beaconry.plans.change_log import ChangeLog
from beaconry.plans.continued import RollingWindow, RunningState
from beaconry.plans.inputs import ByEventTime, Feed, Raw
from beaconry.plans.listings import Listing
from beaconry.plans.logbook import Logbook
from beaconry.plans.tables import (
    DAILY,
    HOURLY,
    TrackTable,
    AsOf,
    During,
    EnrichedFeed,
    IfStored,
    Input,
    FullLoad,
    Rollup,
    Snapshot,
    Table,
    Upserted,
    View,
    recent,
)
from beaconry.sources import access_log, geography, lookups, registries
from beaconry.storage.table import Layout

AS_OF = AsOf()

# Raw inputs

POSITIONS = Feed("positions")
STATUSES = Feed("statuses")
UPLOADS = Raw("uploads")
_BOUNDARIES = Raw("boundaries")
_LOOKUP_LINES = Raw("resource_rows")

# Static data

COUNTRIES = FullLoad(geography.countries, (_BOUNDARIES,), name="countries")
TIMEZONES = FullLoad(geography.timezones, (_BOUNDARIES,), name="timezones")
AIRPORTS = FullLoad(
    geography.airports,
    (Raw("openaip_import"), IfStored(TIMEZONES)),
    name="airports",
    shared=True,
)
ADDRESS_BLOCKS = FullLoad(lookups.address_blocks, (_LOOKUP_LINES,), name="icao24bit")
REGISTRATION_RULES = FullLoad(
    lookups.registration_rules, (_LOOKUP_LINES,), name="registrations"
)
FIRMWARE_EXPIRY = FullLoad(
    lookups.firmware_expiry, (_LOOKUP_LINES,), name="flarm_expiry"
)
HARDWARE_MODELS = FullLoad(
    lookups.hardware_models, (_LOOKUP_LINES,), name="flarm_hardware"
)
CURATED_EQUIPMENT = FullLoad(
    lookups.station_equipment, (_LOOKUP_LINES,), name="receiver_setup"
)
TERRAIN = FullLoad(lambda tiles: tiles, (Raw("elevations"),), name="elevations")
POSITIONS_WITH_ELEVATION = EnrichedFeed(
    lambda positions, tiles: terrain.with_elevation(positions, Raster(tiles)),
    (POSITIONS, TERRAIN),
    name=POSITIONS.name,
    layout=POSITIONS.layout,
)

# Aircraft registries

DDB = FullLoad(registries.ddb, (Raw("ddb_import"),), name="ddb", shared=True)
OPENSKY = FullLoad(registries.opensky, (Raw("opensky_import"),), name="opensky")
WEGLIDE = FullLoad(registries.weglide, (Raw("weglide_import"),), name="weglide")
FLARMNET = FullLoad(registries.flarmnet, (Raw("flarmnet_import"),), name="flarmnet")
COMBINED_REGISTRY = Snapshot(
    registries.combined, (DDB, OPENSKY, WEGLIDE, FLARMNET), name="registration_joined"
)
DEVICE_AUDIT = Snapshot(
    devices.audit,
    (DDB, REGISTRATION_RULES, ADDRESS_BLOCKS),
    name="device_audit",
    shared=True,
)
DEVICE_OVERVIEW = Snapshot(devices.audit_overview, (DEVICE_AUDIT,), name="ddb_joined")
DEVICE_BLOCKS = View(devices.address_blocks, (DDB, ADDRESS_BLOCKS))

# Rollups

# Lookback window of the regular refresh, by bucket width.
LOOKBACKS = {FIVE_MINUTES: HOUR, QUARTER_HOUR: 2 * HOUR, HOUR: 8 * HOUR, DAY: 8 * DAY}


def _rollup(
    build: Callable[[DataFrame], DataFrame], source: Input, width: timedelta
) -> Rollup:
    layout = {HOUR: Layout("ts", WEEK, HOUR), DAY: DAILY}.get(width, HOURLY)
    return Rollup(
        build,
        (source,),
        name=build.__name__,
        layout=layout,
        width=width,
        lookback=LOOKBACKS[width],
    )


POSITIONS_5M = _rollup(position_rollups.positions_5m, POSITIONS, FIVE_MINUTES)
POSITIONS_SENDER_1D = _rollup(position_rollups.positions_sender_1d, POSITIONS_5M, DAY)
POSITIONS_RECEIVER_1D = _rollup(
    position_rollups.positions_receiver_1d, POSITIONS_5M, DAY
)
STATISTICS_SENDER_15M = _rollup(
    position_rollups.statistics_sender_15m, POSITIONS_5M, QUARTER_HOUR
)
STATISTICS_RECEIVER_15M = _rollup(
    position_rollups.statistics_receiver_15m, POSITIONS_5M, QUARTER_HOUR
)
STATISTICS_DST_CALL_15M = _rollup(
    position_rollups.statistics_dst_call_15m, POSITIONS, QUARTER_HOUR
)
RADIAL_15M = _rollup(position_rollups.radial_15m, POSITIONS, QUARTER_HOUR)
RELATIVE_BEARING_15M = _rollup(
    position_rollups.relative_bearing_15m, POSITIONS, QUARTER_HOUR
)
ORIGINAL_ADDRESS_15M = _rollup(
    position_rollups.original_address_15m, POSITIONS, QUARTER_HOUR
)
ORIGINAL_ADDRESS_1D = _rollup(
    position_rollups.original_address_1d, ORIGINAL_ADDRESS_15M, DAY
)
RECEIVER_SETUP_1H = _rollup(position_rollups.receiver_setup_1h, POSITIONS, HOUR)
SENDER_SKETCHES = _rollup(coverage.sender_sketches, POSITIONS, DAY)
STATUSES_15M = _rollup(status_rollups.statuses_15m, STATUSES, QUARTER_HOUR)
STATUSES_1D = _rollup(status_rollups.statuses_1d, STATUSES_15M, DAY)
STATUSES_SENDER_1D = _rollup(status_rollups.statuses_sender_1d, STATUSES_15M, DAY)
STATUSES_RECEIVER_1D = _rollup(status_rollups.statuses_receiver_1d, STATUSES_15M, DAY)
ONLINE_RECEIVER_1D = _rollup(status_rollups.online_receiver_1d, STATUSES, DAY)

# Sums, minima and maxima are the same at any input grain. If a daily rollup is not stored, consumers
# that need only those read the finer-grained rows directly, avoiding the shuffle of a daily aggregation.
_BEACONS = IfStored(POSITIONS_5M, View(position_rollups.single_beacons, (POSITIONS,)))
SIGHTINGS = IfStored(
    POSITIONS_SENDER_1D, View(lambda df: df.filter(FROM_AIRCRAFT), (_BEACONS,))
)
_STATION_POSITIONS = IfStored(
    POSITIONS_RECEIVER_1D, View(lambda df: df.filter(STATION_PROTOCOL), (_BEACONS,))
)
_HEARTBEATS = IfStored(
    STATUSES_RECEIVER_1D, View(status_rollups.single_station_heartbeats, (STATUSES,))
)

# Change events

STATION_STATUS_CHANGES = ChangeLog(
    changes.station_status_changes,
    (STATUSES,),
    name="events_receiver_status",
    layout=DAILY,
    reads=changes.STATUS_INPUT_COLUMNS,
    concerns=FROM_STATION,
    on_conflict=replace_columns("senders_messages"),
)
STATION_MOVES = ChangeLog(
    changes.station_moves,
    (POSITIONS,),
    name="events_receiver_position",
    layout=DAILY,
    reads=changes.MOVE_INPUT_COLUMNS,
    concerns=FROM_STATION,
    on_conflict=KEEP_EXISTING,
)
# The event at a sender's last beacon can gain flags once the next beacon confirms them.
SENDER_RECONFIGURATIONS = ChangeLog(
    changes.sender_reconfigurations,
    (POSITIONS,),
    name="events_sender_position",
    layout=DAILY,
    reads=changes.CONFIGURATION_INPUT_COLUMNS,
    concerns=FROM_KNOWN_AIRCRAFT,
    on_conflict=keep_column_max("event"),
)

# Flights

TAKEOFF_EVENTS = TrackTable(
    takeoffs.detect,
    (ByEventTime(POSITIONS),),
    name="events_takeoff",
    layout=Layout("receiver_ts", WEEK, DAY),
    shared=True,
    keys=("src_call", "receiver_ts"),
    on_conflict=keep_column_max("event"),
    margin=takeoffs.SLICE_OVERLAP,
)
MOVEMENTS = TrackTable(
    takeoffs.at_airports,
    (TAKEOFF_EVENTS, AIRPORTS),
    name="takeoffs",
    layout=Layout("receiver_ts", WEEK, DAY),
    shared=True,
    keys=("src_call", "receiver_ts"),
    on_conflict=replace_columns("event"),
    margin=takeoffs.SLICE_OVERLAP,
)
LOGBOOK = Logbook(
    flights.logbook,
    (MOVEMENTS,),
    name="flight_logbook",
    layout=Layout("event_ts", WEEK, DAY),
    shared=True,
)

# Reception

CONFIRMATIONS = Upserted(
    confirmations.confirmations,
    (POSITIONS,),
    name="confirmations_1d",
    layout=DAILY,
    keys=("ts", "receiver1", "receiver2", "altitude_delta"),
    on_conflict=replace_columns("messages"),
    whole_days=True,
    margin=confirmations.ARRIVAL_TOLERANCE + MICROSECOND,
    # A later reception can become the anchor of its beacon, which may retract a pair's only confirmation.
    retractable=True,
)
RECORDS = Upserted(
    ranking.records,
    (POSITIONS_5M,),
    name="records_1d",
    layout=DAILY,
    shared=True,
    keys=("ts", "src_call", "receiver"),
    on_conflict=OnConflict(when=ranking.BEATS_RECORD),
    whole_days=True,
)
SENDER_QUALITIES = Snapshot(
    quality.sender_relative_qualities,
    (RECORDS,),
    name="sender_relative_qualities",
    layout=DAILY,
    by_day=True,
)
RECEIVER_QUALITIES = Snapshot(
    quality.receiver_relative_qualities,
    (RECORDS,),
    name="receiver_relative_qualities",
    layout=DAILY,
    by_day=True,
)

# Receivers

RECEIVERS = RunningState(
    receivers.latest,
    (SIGHTINGS, _STATION_POSITIONS, _HEARTBEATS),
    name="receivers",
    shared=True,
    summarise=receivers.summaries,
    merge=receivers.merge_summaries,
    present=receivers.from_summaries,
    named_by=("receiver", "src_call", "src_call"),
)
STATIONS = View(receivers.reporting, (RECEIVERS,))
NATIONALITIES = Snapshot(
    receivers.nationalities, (STATIONS, COUNTRIES), name="receiver_countries"
)
RECEIVER_SITES = Snapshot(
    receivers.sites, (STATIONS, NATIONALITIES, AIRPORTS), name="receiver_sites"
)
RECEIVER_EQUIPMENT = View(
    receivers.equipment, (STATIONS, RECEIVER_SETUP_1H, CURATED_EQUIPMENT)
)
RECEIVER_HEALTH = View(
    receivers.health,
    (
        STATIONS,
        recent(STATISTICS_RECEIVER_15M, receivers.HEALTH_PERIOD),
        recent(STATUSES, receivers.HEALTH_PERIOD),
        AS_OF,
    ),
)
RECEIVERS_JOINED = Snapshot(
    receivers.overview,
    (
        STATIONS,
        RECEIVER_SITES,
        RECEIVER_EQUIPMENT,
        RECEIVER_HEALTH,
        recent(STATION_STATUS_CHANGES, receivers.HEALTH_PERIOD),
        recent(STATION_MOVES, receivers.HEALTH_PERIOD),
    ),
    name="receivers_joined",
)
DAILY_SCORES = Upserted(
    ranking.daily_scores,
    (RECORDS, ONLINE_RECEIVER_1D, STATION_MOVES),
    name="rankings_1d",
    layout=DAILY,
    shared=True,
    keys=("ts", "receiver"),
    on_conflict=REPLACE,
    whole_days=True,
)
LEAGUE_TABLE = RollingWindow(
    ranking.league_table,
    (DAILY_SCORES, NATIONALITIES),
    name="receiver_ranking",
    layout=DAILY,
    preceding=ranking.PRECEDING_DAYS,
    entries=ranking.league_entries,
    entrant_columns=("src_call", "iso2"),
)

# Senders

SENDERS = RunningState(
    senders.latest,
    (ORIGINAL_ADDRESS_1D,),
    name="senders",
    shared=True,
    summarise=senders.summaries,
    merge=senders.merge_summaries,
    present=senders.from_summaries,
    named_by=("src_call",),
)
CONFLICTING_DEVICES = Snapshot(
    senders.rival_devices,
    (ORIGINAL_ADDRESS_1D, FIRMWARE_EXPIRY),
    name="rival_devices",
    shared=True,
)
DUPLICATES = Snapshot(
    senders.duplicates, (CONFLICTING_DEVICES, AIRPORTS), name="duplicate_senders"
)
SENDER_DEVICES = View(
    senders.with_device_entry, (SENDERS, DEVICE_AUDIT, FIRMWARE_EXPIRY, AS_OF)
)
SENDER_IDENTITIES = View(
    senders.with_identity, (SENDER_DEVICES, OPENSKY, WEGLIDE, FLARMNET, HARDWARE_MODELS)
)
SENDER_CHECKS = Snapshot(
    senders.with_duplicate_check,
    (SENDER_IDENTITIES, CONFLICTING_DEVICES),
    name="sender_profiles",
)
SENDER_LOCATIONS = Snapshot(
    senders.whereabouts, (SENDERS, AIRPORTS), name="sender_whereabouts"
)
SENDERS_JOINED = Snapshot(
    senders.overview,
    (
        SENDER_CHECKS,
        SENDER_LOCATIONS,
        MOVEMENTS,
        During(
            RECORDS,
            lambda as_of: Span(as_of - senders.RANGE_PERIOD, as_of + MICROSECOND),
        ),
    ),
    name="senders_joined",
)

# Sorted listings

LISTINGS = {
    "receivers_joined": Listing.of(RECEIVERS_JOINED, "iso2", "src_call"),
    "senders_latest": Listing.of(SENDERS, "src_call"),
    "duplicate_senders": Listing.of(DUPLICATES, "src_call", "original_address"),
    "sender_relative_qualities": Listing.of(SENDER_QUALITIES, "ts", "src_call"),
    "receiver_relative_qualities": Listing.of(RECEIVER_QUALITIES, "ts", "receiver"),
}

# Web traffic

LABELLED_LOG = Snapshot(
    access_log.labelled, (Raw("access_log"),), name="access_log_labels"
)

TABLES = {
    table.name: table
    for table in [*globals().values(), *LISTINGS.values()]
    if isinstance(table, Table)
}
