WITH receptions AS (
    SELECT floor(location.lon * 16)::INT AS cell_x, floor(location.lat * 16)::INT AS cell_y,
           (src_call, receiver_ts) AS beacon, src_call, receiver, altitude
    FROM positions
    WHERE dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND NOT starts_with(src_call, 'RND') AND plausibility = 0
      AND receiver_ts IS NOT NULL AND abs(location.lon) <= 180 AND abs(location.lat) <= 90
)
SELECT cell_x, cell_y, count(*) AS messages, count(DISTINCT src_call) AS senders, count(DISTINCT receiver) AS receivers,
       count(DISTINCT beacon) AS beacons, count(DISTINCT beacon) FILTER (witnesses = 1) AS single_beacons,
       first(receiver ORDER BY heard DESC, receiver) AS best_receiver, max(heard) AS best_beacons,
       min(altitude) AS altitude_min
FROM (
    SELECT *, count(DISTINCT receiver) OVER (PARTITION BY cell_x, cell_y, beacon) AS witnesses,
           count(DISTINCT beacon) OVER (PARTITION BY cell_x, cell_y, receiver) AS heard
    FROM receptions
)
GROUP BY cell_x, cell_y
