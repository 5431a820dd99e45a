-- uses: records_1d, online_receiver_1d, events_receiver_position
SELECT DISTINCT ON (r.ts, r.receiver) r.*,
       o.buckets_5m / (SELECT max(buckets_5m) FROM online_receiver_1d d WHERE d.ts = r.ts) AS online,
       o.ts IS NULL
           OR NOT EXISTS (FROM records_1d n WHERE n.ts = r.ts AND n.receiver = r.receiver AND n.distance_min <= 200000)
           OR EXISTS (
               FROM events_receiver_position e
               WHERE e.src_call = r.receiver AND date_trunc('day', e.ts) = r.ts AND event IN (2, 3)
           ) AS is_disqualified
FROM records_1d r LEFT JOIN online_receiver_1d o ON o.ts = r.ts AND o.src_call = r.receiver
ORDER BY r.distance_max DESC, r.src_call
