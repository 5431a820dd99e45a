SELECT ('0x' || icao24)::BIGINT AS address, registration, manufacturername AS manufacturer, model
FROM opensky_import
WHERE regexp_full_match(icao24, '[0-9a-fA-F]{1,6}')
QUALIFY line_no = min(line_no) OVER (PARTITION BY address)
