SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS ts, dst_call, receiver, count(*) AS messages FROM positions GROUP BY ALL
