-- uses: beacons
SELECT time_bucket(INTERVAL 15 MINUTE, b.ts) AS ts, src_call, original_address, b.ts AS ts_last,
       lon, lat, altitude, address_type, aircraft_type, is_stealth, is_notrack, address,
       first_value(b.software_version) OVER versions AS software_version,
       first_value(if(b.software_version IS NULL, NULL, b.hardware_version)) OVER versions AS hardware_version,
       count(*) OVER g AS messages
FROM beacons b
WHERE by_aircraft AND is_named AND address IS NOT NULL
WINDOW g AS (PARTITION BY time_bucket(INTERVAL 15 MINUTE, b.ts), src_call, original_address),
       versions AS (g ORDER BY b.software_version IS NULL, b.ts DESC, b.software_version DESC, b.hardware_version DESC)
QUALIFY 1 = row_number() OVER (
    g ORDER BY b.ts DESC, lon DESC, lat DESC, altitude DESC,
               address_type DESC, aircraft_type DESC, is_stealth DESC, is_notrack DESC, address DESC
)
