-- uses: beacons
WITH delayed AS (
    SELECT receiver, src_call, ts, (epoch_us(ts) - epoch_us(receiver_ts)) / 1e6 AS delay,
           coalesce(ts - lag(ts) OVER (PARTITION BY receiver ORDER BY ts) > INTERVAL 2 SECOND, true) AS opens
    FROM beacons
    WHERE by_aircraft AND delay > 60
)
SELECT receiver, min(ts) AS ts_first, max(ts) AS ts_last, count(*) AS messages,
       count(DISTINCT src_call) AS senders, max(delay) AS delay_max_s
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY receiver ORDER BY ts) AS burst FROM delayed)
GROUP BY receiver, burst
HAVING count(*) >= 5
