-- uses: receivers_latest, statistics_receiver_15m
SELECT src_call, if(ts_last_position > TIMESTAMPTZ '2025-05-10 23:50:00Z', 'ONLINE', 'OFFLINE') AS online,
       if(count(ts) = 0, 'BLIND', if(max(ts) > TIMESTAMPTZ '2025-05-10 00:00:00Z', 'GOOD', 'WARNING')) AS sighted,
       if(count(ts) = 0, 'BLIND', if(max(distance) < 10000, 'WARNING', 'GOOD')) AS range_check,
       if(count(normalized_quality) = 0, 'BLIND', if(max(normalized_quality) < 10, 'WARNING', 'GOOD')) AS quality_check
FROM receivers_latest
LEFT JOIN statistics_receiver_15m ON receiver = src_call AND distance IS NOT NULL
    AND ts > TIMESTAMPTZ '2025-05-08 00:00:00Z'
GROUP BY src_call, ts_last_position
