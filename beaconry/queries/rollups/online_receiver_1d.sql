-- uses: station_heartbeats
SELECT date_trunc('day', h.ts) AS ts, src_call, count(*) AS messages,
       count(DISTINCT floor(epoch(h.ts) / 300)) AS buckets_5m,
       avg(epoch_us(h.ts) - epoch_us(receiver_ts)) / 1e6 AS latency_s
FROM station_heartbeats h
GROUP BY ALL
