"""Explicit schemas for all raw inputs. Schema inference is never used."""

POINT = "struct<lon: double, lat: double>"

POSITIONS = f"""
    ts timestamp, src_call string, dst_call string, receiver string,
    receiver_time string, symbol_table string, symbol_code string,
    course smallint, speed smallint, altitude int,
    address_type smallint, aircraft_type smallint, is_stealth boolean, is_notrack boolean, address bigint,
    climb_rate int, turn_rate double, error smallint, frequency_offset double, signal_quality double,
    gps_quality string, flight_level double, signal_power double,
    software_version double, hardware_version smallint, original_address bigint, unparsed string,
    receiver_ts timestamp, bearing double, distance double, normalized_quality double,
    location {POINT}, elevation int, plausibility smallint
"""

STATUSES = """
    ts timestamp, src_call string, dst_call string, receiver string, receiver_time string,
    version string, platform string, cpu_load double, ram_free double, ram_total double,
    ntp_offset double, ntp_correction double, voltage double, amperage double, cpu_temperature double,
    visible_senders smallint, latency double, senders smallint,
    rf_correction_manual smallint, rf_correction_automatic double, noise double,
    senders_signal_quality double, senders_messages int,
    good_senders_signal_quality double, good_senders int, good_and_bad_senders int,
    unparsed string, receiver_ts timestamp
"""

# Columns of the CSV downloads, in file order. All are strings.
DDB_FIELDS = (
    "device_type",
    "device_id",
    "aircraft_model",
    "registration",
    "cn",
    "tracked",
    "identified",
    "aircraft_type",
)
OPENSKY_FIELDS = (
    "icao24",
    "registration",
    "manufacturericao",
    "manufacturername",
    "model",
    "typecode",
    "serialnumber",
    "linenumber",
    "icaoaircrafttype",
    "operator",
    "operatorcallsign",
    "operatoricao",
    "operatoriata",
    "owner",
    "testreg",
)
AIRPORT_FIELDS = (
    "name",
    "code",
    "country",
    "lat",
    "lon",
    "elev",
    "style",
    "rwdir",
    "rwlen",
    "rwwidth",
    "freq",
    "description",
)

# Scalar fields of a WeGlide JSON record. The id is a variant so that its JSON type can be checked.
WEGLIDE_RECORD = "id variant, name string, competition_id string, until string"


def build_string_schema(fields: tuple[str, ...]) -> str:
    return ", ".join(f"{field} string" for field in fields)


NUMBERED_LINES_SCHEMA = "line_no bigint, raw string"

SCHEMAS = {
    "positions": POSITIONS,
    "statuses": STATUSES,
    "ddb_import": f"line_no bigint, {build_string_schema(DDB_FIELDS)}",
    "opensky_import": f"line_no bigint, {build_string_schema(OPENSKY_FIELDS)}",
    "weglide_import": NUMBERED_LINES_SCHEMA,
    "flarmnet_import": NUMBERED_LINES_SCHEMA,
    "access_log": NUMBERED_LINES_SCHEMA,
    "beacon_log": "line_no bigint, ts timestamp, raw string",
    "openaip_import": f"line_no bigint, file_name string, {build_string_schema(AIRPORT_FIELDS)}",
    "resource_rows": "row_no bigint, file_name string, cells array<string>",
    "boundaries": f"gid bigint, layer string, code string, geom array<array<array<{POINT}>>>",
    "elevations": """
        rid bigint, west double, north double, cell_size double, width int, height int, cells array<smallint>
    """,
    "uploads": """
        upload_id bigint, timestamp_upload timestamp, ip_address string, kind string, file_name string, content binary
    """,
}
