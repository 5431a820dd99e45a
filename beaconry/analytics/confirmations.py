"""Find stations that confirm each other by receiving the same beacons."""

from __future__ import annotations

from pyspark.sql import DataFrame

from beaconry.functions.beacons import FROM_AIRCRAFT, HAS_LOCATION, NOT_ANONYMOUS
from beaconry.functions.time import DAY, FIVE_MINUTES, bucket, shift_timestamp
from beaconry.operators.components import connected_components
from beaconry.operators.relational import aggregate, skew_join
from beaconry.storage.scratch import materialize

# How far outside its event-time day a beacon may arrive and still be counted.
ARRIVAL_TOLERANCE = FIVE_MINUTES


def confirmations(positions: DataFrame) -> DataFrame:
    """Count how often two stations reported a beacon at the same location, by day and altitude difference.

    The station that sorts first is the beacon's anchor, and the others are compared only with it, so
    the cost is linear rather than quadratic in the number of receptions.
    """
    day = bucket("receiver_ts", DAY)
    beacon_keys = ["receiver_ts", "src_call"]
    receptions = positions.filter(
        f"{FROM_AIRCRAFT} AND {NOT_ANONYMOUS} AND coalesce(error, 0) = 0 AND altitude IS NOT NULL AND {HAS_LOCATION}"
        f" AND ts BETWEEN {shift_timestamp(day, -ARRIVAL_TOLERANCE)} AND {shift_timestamp(day, DAY + ARRIVAL_TOLERANCE)}"
    ).selectExpr(*beacon_keys, "receiver", "altitude", "location.*")
    anchors = (
        aggregate(
            receptions,
            beacon_keys,
            "min(struct(receiver, altitude, lon, lat)) AS anchor",
            "max(receiver) AS last",
        )
        .filter("anchor.receiver < last")
        .selectExpr(
            *beacon_keys,
            "anchor.lon",
            "anchor.lat",
            "anchor.receiver AS receiver2",
            "anchor.altitude AS altitude2",
        )
    )
    return aggregate(
        skew_join(receptions, anchors, [*beacon_keys, "lon", "lat"], "inner").filter(
            "receiver <> receiver2"
        ),
        [
            f"{day} AS ts",
            "receiver AS receiver1",
            "receiver2",
            "bigint(altitude2) - altitude AS altitude_delta",
        ],
        "count(*) AS messages",
    )


def find_receiver_groups(confirmations: DataFrame) -> DataFrame:
    """Find each day's connected components of stations that confirm each other, directly or transitively."""

    def node_id_expr(receiver_column: str) -> str:
        return f"concat(unix_seconds(ts), ' ', {receiver_column})"

    edges = materialize(confirmations.select("ts", "receiver1", "receiver2").distinct())
    components = connected_components(
        edges.selectExpr(
            f"{node_id_expr('receiver1')} AS a", f"{node_id_expr('receiver2')} AS b"
        )
    )
    stations = aggregate(
        edges.selectExpr("ts", "explode(array(receiver1, receiver2)) AS receiver"),
        ["ts", "receiver"],
        "count(*) AS neighbours",
        f"{node_id_expr('receiver')} AS node",
    )
    groups = aggregate(
        components,
        ["component"],
        "min(substr(node, instr(node, ' ') + 1)) AS group_id",
        "count(*) AS group_size",
    )
    members = skew_join(
        stations.join(components, "node"), groups, ["component"], "inner"
    )
    return members.select("ts", "receiver", "group_id", "group_size", "neighbours")
