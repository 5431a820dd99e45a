-- uses: positions_5m
SELECT date_trunc('day', p.ts) AS ts, src_call, receiver, min(ts_first) OVER g AS ts_first, ts_last, lon, lat, altitude,
       min(COLUMNS('_min$')) OVER g, max(COLUMNS('_max$')) OVER g,
       (sum(messages) OVER g)::BIGINT AS messages, count(*) OVER g AS buckets_5m
FROM positions_5m p
WHERE dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK')
WINDOW g AS (PARTITION BY date_trunc('day', p.ts), src_call, receiver)
QUALIFY row_number() OVER (g ORDER BY ts_last DESC, lon DESC, lat DESC, altitude DESC) = 1
