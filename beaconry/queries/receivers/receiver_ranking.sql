-- uses: rankings_1d, station_countries
WITH pairs AS MATERIALIZED (
    SELECT ts, receiver, iso2, flag, r.src_call, ts_first, ts_last, coalesce(altitude_max, 0) AS altitude,
           coalesce(distance_max, 0) AS distance, coalesce(online, 0) AS online, dense_rank() OVER (ORDER BY ts) AS day
    FROM (
        SELECT src_call AS receiver, iso2, flag, unnest((SELECT list(DISTINCT ts) FROM rankings_1d)) AS ts
        FROM station_countries WHERE iso2 IS NOT NULL
    ) LEFT JOIN (FROM rankings_1d WHERE NOT is_disqualified) r USING (ts, receiver)
), scored AS (
    SELECT p.* EXCLUDE (day), max(e.distance) AS distance_max, sum(e.distance ORDER BY e.day) / count(*) AS points
    FROM pairs p JOIN pairs e ON e.receiver = p.receiver AND p.day - e.day BETWEEN 0 AND 30
    GROUP BY ALL
    HAVING points > 0
)
SELECT *, rank() OVER (PARTITION BY ts ORDER BY points DESC, receiver)::INT AS ranking_global,
       rank() OVER (PARTITION BY ts, iso2 ORDER BY points DESC, receiver)::INT AS ranking_country
FROM scored
