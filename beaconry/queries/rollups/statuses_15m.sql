SELECT time_bucket(INTERVAL 15 MINUTE, s.ts) AS ts, src_call, dst_call, receiver,
       min(s.ts) OVER g AS ts_first, s.ts AS ts_last, version, platform, count(*) OVER g AS messages
FROM statuses s
WHERE dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK', 'OGNSDR', 'APRS') AND NOT starts_with(src_call, 'RND')
WINDOW g AS (PARTITION BY time_bucket(INTERVAL 15 MINUTE, s.ts), src_call, dst_call, receiver)
QUALIFY row_number() OVER (g ORDER BY s.ts DESC, version DESC, platform DESC) = 1
