WITH points AS MATERIALIZED (
    SELECT src_call, receiver_ts, epoch_us(receiver_ts) AS moment, location.lon, location.lat, altitude::BIGINT AS feet
    FROM positions
    WHERE dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND NOT starts_with(src_call, 'RND') AND plausibility = 0
      AND speed > 0 AND receiver_ts IS NOT NULL AND altitude IS NOT NULL
      AND location.lon BETWEEN -180 AND 180 AND location.lat BETWEEN -90 AND 90
    QUALIFY row_number() OVER (PARTITION BY src_call, receiver_ts ORDER BY ts, location.lon, location.lat, altitude) = 1
), close_points AS (
    SELECT a.src_call AS src_call1, b.src_call AS src_call2, least(a.receiver_ts, b.receiver_ts) AS ts,
           abs(a.feet - b.feet) AS altitude_gap,
           2 * 6371008.77 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) AS distance
    FROM points a JOIN points b ON b.moment > a.moment - 30000000 AND b.moment < a.moment + 30000000
    WHERE a.src_call < b.src_call AND altitude_gap < 500 AND distance < 500
), paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY src_call1, src_call2 ORDER BY ts) + INTERVAL 5 MINUTE AS is_new
    FROM close_points
)
SELECT src_call1, src_call2, min(ts) AS ts_first, max(ts) AS ts_last, count(*) AS contacts,
       min(distance) AS distance_min, min(altitude_gap)::INT AS altitude_gap_min
FROM (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY src_call1, src_call2 ORDER BY ts) AS encounter FROM paused)
GROUP BY src_call1, src_call2, encounter
