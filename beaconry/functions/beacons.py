"""SQL expressions for classifying a beacon's sender and extracting its location."""

from __future__ import annotations

from beaconry.functions.text import is_in

# Protocol names (dst_call) of aircraft beacons. Direction statistics also include the versioned protocols.
AIRCRAFT_PROTOCOLS = ("OGFLR", "OGNFNT", "OGNTRK")
DIRECTION_PROTOCOLS = ("OGFLR", "OGFLR6", "OGFLR7", "OGNFNT", "OGNTRK")
# Protocols that stations may use to report their equipment.
SETUP_PROTOCOLS = ("OGNSDR", "OGNSXR")

FROM_AIRCRAFT = is_in("dst_call", AIRCRAFT_PROTOCOLS)
STATION_PROTOCOL = "dst_call = 'OGNSDR'"
GENERIC_PROTOCOL = "dst_call = 'APRS'"
# A generic-protocol message originates from a station if its receiver is a server.
VIA_SERVER = "startswith(receiver, 'GLIDERN')"
FROM_STATION = f"({STATION_PROTOCOL} OR ({GENERIC_PROTOCOL} AND {VIA_SERVER}))"

# Anonymous senders use random names that start with RND.
NOT_ANONYMOUS = "NOT startswith(src_call, 'RND')"
FROM_KNOWN_AIRCRAFT = f"({FROM_AIRCRAFT} AND {NOT_ANONYMOUS} AND address IS NOT NULL)"

# Treat the whole location as missing if either coordinate is null.
HAS_LOCATION = "(location.lon IS NOT NULL AND location.lat IS NOT NULL)"
COORDINATES = (
    "IF(location.lat IS NULL, NULL, location.lon) AS lon",
    "IF(location.lon IS NULL, NULL, location.lat) AS lat",
)
