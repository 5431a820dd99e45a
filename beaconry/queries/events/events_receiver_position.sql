-- uses: beacons
WITH places AS (
    SELECT DISTINCT ON (src_call, ts) src_call, ts, altitude, lon, lat
    FROM beacons
    WHERE by_station AND altitude IS NOT NULL AND lon IS NOT NULL
    ORDER BY altitude DESC, lon DESC, lat DESC
)
SELECT b.*, coalesce((b.altitude <> p.altitude)::INT + 2 * (b.lon <> p.lon OR b.lat <> p.lat)::INT,
       0)::SMALLINT AS event
FROM places b ASOF LEFT JOIN places p ON b.src_call = p.src_call AND b.ts > p.ts
WHERE p.ts IS NULL OR event > 0
