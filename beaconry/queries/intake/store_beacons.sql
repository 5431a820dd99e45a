SELECT feed, ts::DATE AS day, count(*) FILTER (fits) AS stored, count(*) FILTER (NOT fits) AS rejected,
       min(ts) FILTER (fits) AS ts_first, max(ts) FILTER (fits) AS ts_last
FROM (
    SELECT feed, ts, greatest(length(src_call), length(dst_call), length(receiver)) <= 9 AND length(receiver_time) <= 7
                     AND greatest(length(symbol_table), length(symbol_code), 0) <= 1 AS fits
    FROM (SELECT 'positions' AS feed, * FROM positions UNION ALL BY NAME SELECT 'statuses' AS feed, * FROM statuses)
)
GROUP BY ALL
