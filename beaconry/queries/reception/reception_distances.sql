-- uses: beacons
SELECT b.ts, b.src_call, b.receiver, b.distance AS reported_distance, s.ts AS station_ts,
       2 * 6371008.77 * asin(sqrt(sin(radians(b.lat - s.lat) / 2) ** 2
           + cos(radians(s.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - s.lon) / 2) ** 2)) AS distance
FROM (FROM beacons WHERE by_aircraft AND lon IS NOT NULL) b
ASOF LEFT JOIN (
    SELECT DISTINCT ON (src_call, ts) * FROM beacons WHERE by_station AND lon IS NOT NULL ORDER BY lon DESC, lat DESC
) s ON b.receiver = s.src_call AND b.ts >= s.ts
