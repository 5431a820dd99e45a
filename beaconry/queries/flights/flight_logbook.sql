-- uses: airport_movements
WITH steps AS (
    SELECT src_call, receiver_ts, event % 2 AS lands, airport_name, airport_iso2,
           row_number() OVER (PARTITION BY src_call ORDER BY receiver_ts) AS n
    FROM airport_movements
)
SELECT e.src_call, e.receiver_ts AS event_ts,
       up.receiver_ts AS takeoff_ts, up.airport_name AS takeoff_airport, up.airport_iso2 AS takeoff_iso2,
       down.receiver_ts AS landing_ts, down.airport_name AS landing_airport, down.airport_iso2 AS landing_iso2,
       CASE concat(e.lands, successor.lands)
           WHEN '01' THEN 'OK' WHEN '0' THEN 'WARNING: NOT LANDED YET'
           WHEN '00' THEN 'ERROR: NO LANDING FOUND' WHEN '11' THEN 'ERROR: NO TAKEOFF FOUND' END AS check_state,
       strftime(coalesce(takeoff_ts, landing_ts), '%Y-%m-%d') AS str_date,
       strftime(takeoff_ts, '%H:%M') AS str_takeoff,
       strftime(landing_ts, '%H:%M') AS str_landing,
       strftime(to_timestamp(60 * (floor(epoch(landing_ts) / 60) - floor(epoch(takeoff_ts) / 60))),
           '%H:%M') AS str_duration
FROM steps e
LEFT JOIN steps successor ON successor.src_call = e.src_call AND successor.n = e.n + 1
LEFT JOIN (FROM steps WHERE lands = 0) up ON up.src_call = e.src_call AND up.n = e.n
LEFT JOIN (FROM steps WHERE lands = 1) down ON down.src_call = e.src_call AND down.n = e.n + 1
WHERE check_state IS NOT NULL
