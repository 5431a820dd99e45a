-- uses: events_takeoff, airport_movements
WITH RECURSIVE stray AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY receiver_ts, src_call) AS n
    FROM events_takeoff ANTI JOIN airport_movements USING (src_call, receiver_ts)
), links AS MATERIALIZED (
    SELECT a.n AS here, b.n AS there
    FROM stray a JOIN stray b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE 2 * 6371008.77 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) < 500
), reached AS (
    SELECT here AS origin, here AS n FROM links GROUP BY here HAVING here = min(there)
    UNION SELECT origin, there FROM reached JOIN links ON here = n
)
SELECT min(receiver_ts) AS first_ts, arg_min(src_call, n) AS first_src_call,
       count(*) FILTER (event % 2 = 0) AS takeoffs, count(*) FILTER (event % 2 = 1) AS landings,
       count(DISTINCT src_call) AS aircraft, avg(lon) AS lon, avg(lat) AS lat
FROM stray JOIN (SELECT n, min(origin) AS site FROM reached GROUP BY n) USING (n)
GROUP BY site
HAVING count(*) >= 3
