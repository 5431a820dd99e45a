-- uses: beacons
WITH heard AS (
    SELECT src_call, receiver_ts, first_value({speed: speed, course: course, altitude: altitude, lon: lon, lat: lat})
        OVER (
               PARTITION BY src_call, receiver_ts ORDER BY coalesce(error, 0), ts, speed, course, altitude, lon, lat
           ) AS b,
           row_number() OVER (PARTITION BY src_call ORDER BY receiver_ts) AS n
    FROM beacons
    WHERE by_aircraft AND aircraft_type BETWEEN 1 AND 15 AND receiver_ts IS NOT NULL
), steps AS (
    SELECT *, receiver_ts - lag(receiver_ts) OVER track AS pause, lag(b) OVER track AS a
    FROM heard WINDOW track AS (PARTITION BY src_call ORDER BY n)
), chains AS (
    SELECT src_call, receiver_ts, n, b.*,
           coalesce(pause < INTERVAL 30 SECOND AND 2 * 6371008.77 * asin(sqrt(sin(radians(b.lat - a.lat) / 2) ** 2
               + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2)) < 500,
               false) AS is_linked,
           max(if(is_linked, 0, n)) OVER (PARTITION BY src_call ORDER BY n) AS chain
    FROM steps
), spans AS (
    SELECT *, list(speed) OVER (linked ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS earlier,
           (list(speed) OVER (linked ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING))[:if(n - chain >= 2, 3, 1)] AS later
    FROM chains WINDOW linked AS (PARTITION BY src_call, chain ORDER BY n)
), judged AS (
    SELECT *, (2 * (len(earlier) + len(later) - 2) + CASE
               WHEN list_max(earlier) < 55 / 1.852 AND list_min(later) > 55 / 1.852 THEN 0
               WHEN list_min(earlier) > 40 / 1.852 AND list_max(later) < 40 / 1.852 THEN 1 END)::SMALLINT AS event
    FROM spans
    WHERE n > chain AND list_count(earlier || later) = len(earlier || later)
)
SELECT src_call, receiver_ts, course, altitude, lon, lat, event FROM judged WHERE event IS NOT NULL
