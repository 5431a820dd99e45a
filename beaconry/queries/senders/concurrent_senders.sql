WITH RECURSIVE points AS MATERIALIZED (
    SELECT *, epoch_us(receiver_ts) AS moment, row_number() OVER (ORDER BY receiver_ts) AS id
    FROM (
        SELECT DISTINCT src_call, receiver_ts, location.lon, location.lat FROM positions
        WHERE dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND NOT starts_with(src_call, 'RND') AND coalesce(error, 0) = 0
          AND receiver_ts IS NOT NULL AND location.lon BETWEEN -180 AND 180 AND location.lat BETWEEN -90 AND 90
    )
), links AS MATERIALIZED (
    SELECT a.id AS here, b.id AS there
    FROM points a JOIN points b ON a.src_call = b.src_call AND abs(a.moment - b.moment) < 30000000
    WHERE 2 * 6371008.77 * asin(least(1, sqrt(sin(radians(a.lat - b.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lon - b.lon) / 2) ** 2))) < 500
), reached(origin, id) AS (
    SELECT here, here FROM links GROUP BY here HAVING min(there) = here
    UNION
    SELECT origin, there FROM reached JOIN links ON here = id
), spans AS MATERIALIZED (
    SELECT src_call, track, min(receiver_ts) AS ts_first, max(receiver_ts) AS ts_last
    FROM points JOIN (SELECT id, min(origin) AS track FROM reached GROUP BY id) USING (id)
    GROUP BY ALL
    HAVING count(DISTINCT receiver_ts) >= 3
), met AS (
    SELECT a.src_call, a.track, a.ts_first, count(*) AS overlapping, count(*) FILTER (b.ts_first <= a.ts_first) AS active
    FROM spans a JOIN spans b ON a.src_call = b.src_call AND b.ts_first <= a.ts_last AND b.ts_last >= a.ts_first
    GROUP BY ALL
)
SELECT src_call, count(*) AS tracks, count(*) FILTER (overlapping > 1) AS conflicting_tracks, max(active) AS devices,
       min(ts_first) FILTER (active > 1) AS first_conflict
FROM met
GROUP BY ALL
