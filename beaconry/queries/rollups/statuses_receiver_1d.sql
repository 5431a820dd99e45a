-- uses: statuses_15m
SELECT date_trunc('day', q.ts) AS ts, src_call, dst_call, receiver, min(ts_first) AS ts_first, max(ts_last) AS ts_last,
       last(COLUMNS('version|platform') ORDER BY q.ts), sum(messages)::BIGINT AS messages, count(*) AS buckets_15m
FROM statuses_15m q
WHERE dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN'))
GROUP BY ALL
