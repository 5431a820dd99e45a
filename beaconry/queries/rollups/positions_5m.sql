-- uses: beacons
SELECT time_bucket(INTERVAL 5 MINUTE, b.ts) AS ts, src_call, dst_call, receiver, original_address, plausibility,
       min(b.ts) OVER g AS ts_first, b.ts AS ts_last, lon, lat, altitude,
       min(distance) OVER g AS distance_min, max(distance) OVER g AS distance_max,
       min(altitude) OVER g AS altitude_min, max(altitude) OVER g AS altitude_max,
       min(normalized_quality) OVER g AS normalized_quality_min,
       max(normalized_quality) OVER g AS normalized_quality_max,
       count(*) OVER g AS messages
FROM beacons b
WHERE is_named AND (by_station OR (by_aircraft AND address IS NOT NULL))
WINDOW g AS (
    PARTITION BY time_bucket(INTERVAL 5 MINUTE, b.ts), src_call, dst_call, receiver, original_address, plausibility
)
QUALIFY row_number() OVER (g ORDER BY b.ts DESC, lon DESC, lat DESC, altitude DESC) = 1
