-- uses: beacons
SELECT src_call, row_number() OVER (PARTITION BY src_call ORDER BY receiver_ts NULLS LAST, ts, lon, lat) AS seq,
       receiver_ts, ts, lon, lat
FROM beacons
WHERE lon IS NOT NULL
