-- uses: beacons
WITH heard AS (
    SELECT *, date_trunc('day', receiver_ts) AS day FROM beacons
    WHERE by_aircraft AND is_named AND coalesce(error, 0) = 0 AND altitude IS NOT NULL AND lon IS NOT NULL
      AND ts BETWEEN day - INTERVAL 5 MINUTE AND day + INTERVAL 1445 MINUTE
), anchors AS (
    SELECT DISTINCT ON (src_call, receiver_ts) * FROM heard ORDER BY receiver, altitude, lon, lat
)
SELECT h.day AS ts, h.receiver AS receiver1, a.receiver AS receiver2,
       a.altitude::BIGINT - h.altitude AS altitude_delta, count(*) AS messages
FROM heard h JOIN anchors a USING (src_call, receiver_ts, lon, lat)
WHERE h.receiver <> a.receiver
GROUP BY ALL
