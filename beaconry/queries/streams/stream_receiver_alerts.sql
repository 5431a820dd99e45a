WITH signs AS (
    SELECT src_call AS station, 'alive' AS light, ts
    FROM (SELECT ts, src_call, dst_call, receiver FROM positions UNION ALL SELECT ts, src_call, dst_call, receiver FROM statuses)
    WHERE dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN'))
    UNION
    SELECT receiver, 'sighted', ts FROM positions
    WHERE dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AND address IS NOT NULL AND NOT starts_with(src_call, 'RND')
), neighbours AS (
    SELECT *, lag(ts) OVER w AS previous, coalesce(lead(ts) OVER w, TIMESTAMPTZ '2025-05-11 00:00:00Z') AS next
    FROM signs WHERE ts < TIMESTAMPTZ '2025-05-11 00:00:00Z'
    WINDOW w AS (PARTITION BY station, light ORDER BY ts)
)
SELECT station, light, ts, if(light = 'alive', 'ONLINE', 'GOOD') AS state, previous AS last_sign
FROM neighbours
WHERE previous IS NULL OR ts >= previous + to_hours(if(light = 'alive', 1, 72))
UNION ALL
SELECT station, light, ts + to_hours(silent_hours), state, ts
FROM neighbours
JOIN (VALUES ('alive', 1, 'OFFLINE'), ('sighted', 72, 'WARNING'), ('sighted', 168, 'BLIND')) l(light, silent_hours, state)
    USING (light)
WHERE ts + to_hours(silent_hours) <= next
