WITH signs AS (
    SELECT DISTINCT src_call, ts
    FROM (SELECT ts, src_call, dst_call, receiver FROM positions UNION ALL SELECT ts, src_call, dst_call, receiver FROM statuses)
    WHERE (dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN')))
      AND ts < TIMESTAMPTZ '2025-05-11 00:00:00Z'
), gaps AS (
    SELECT src_call, ts AS ts_start, lead(ts) OVER station IS NULL AS is_open,
           coalesce(lead(ts) OVER station, TIMESTAMPTZ '2025-05-11 00:00:00Z') AS ts_end,
           (epoch_us(ts_end) - epoch_us(ts_start)) / 1e6 AS duration_s
    FROM signs WINDOW station AS (PARTITION BY src_call ORDER BY ts)
)
SELECT *, (
    SELECT count(*) FROM positions p
    WHERE p.dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND p.receiver = g.src_call AND p.ts > ts_start AND p.ts < ts_end
) AS receptions
FROM gaps g
WHERE duration_s >= 3600
