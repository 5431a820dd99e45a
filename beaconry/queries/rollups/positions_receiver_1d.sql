-- uses: positions_5m
SELECT date_trunc('day', p.ts) AS ts, src_call, receiver, min(ts_first) OVER g AS ts_first, ts_last, lon, lat, altitude,
       (sum(messages) OVER g)::BIGINT AS messages, count(*) OVER g AS buckets_5m,
       lon <> first_value(lon) OVER early OR lat <> first_value(lat) OVER early AS location_changed,
       altitude <> first_value(altitude) OVER early AS altitude_changed
FROM positions_5m p
WHERE dst_call = 'OGNSDR'
WINDOW g AS (PARTITION BY date_trunc('day', p.ts), src_call, receiver),
       early AS (g ORDER BY p.ts_first, lon NULLS FIRST, lat NULLS FIRST, altitude NULLS FIRST)
QUALIFY row_number() OVER (g ORDER BY ts_last DESC, lon DESC, lat DESC, altitude DESC) = 1
