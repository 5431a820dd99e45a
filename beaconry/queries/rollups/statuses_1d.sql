-- uses: statuses_15m
SELECT date_trunc('day', q.ts) AS ts, src_call, dst_call, receiver, min(q.ts) AS ts_first, max(q.ts) AS ts_last,
       last(COLUMNS('version|platform') ORDER BY q.ts), sum(messages)::BIGINT AS messages, count(*) AS buckets_15m
FROM statuses_15m q
GROUP BY ALL
