-- uses: positions_5m
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS ts, receiver,
       sum(messages)::BIGINT AS messages,
       sum(if(dst_call = 'OGFLR', messages, NULL))::BIGINT AS messages_ogflr,
       sum(if(dst_call = 'OGNFNT', messages, NULL))::BIGINT AS messages_ognfnt,
       sum(if(dst_call = 'OGNTRK', messages, NULL))::BIGINT AS messages_ogntrk,
       count(DISTINCT if(dst_call = 'OGFLR', src_call, NULL)) AS senders_ogflr,
       count(DISTINCT if(dst_call = 'OGNFNT', src_call, NULL)) AS senders_ognfnt,
       count(DISTINCT if(dst_call = 'OGNTRK', src_call, NULL)) AS senders_ogntrk,
       max(COLUMNS('(distance|normalized_quality)_max')) AS '\1',
       max(if(dst_call = 'OGFLR', COLUMNS('(distance|normalized_quality)_max'), NULL)) AS '\1_ogflr',
       max(if(dst_call = 'OGNFNT', COLUMNS('(distance|normalized_quality)_max'), NULL)) AS '\1_ognfnt',
       max(if(dst_call = 'OGNTRK', COLUMNS('(distance|normalized_quality)_max'), NULL)) AS '\1_ogntrk',
       max(if(is_confirmed, COLUMNS('(distance|normalized_quality)_max'), NULL)) AS '\1_confirmed',
       count(*) AS buckets_5m
FROM (SELECT *, plausibility = 0 AND distance_max + normalized_quality_max IS NOT NULL AS is_confirmed
    FROM positions_5m)
WHERE dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK')
GROUP BY ALL
