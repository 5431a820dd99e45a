-- uses: records_1d
WITH peers AS (
    SELECT ts, src_call, len(qs) AS n, [qs[(j * len(qs) + 9) // 10] FOR j IN range(1, 10)] AS deciles
    FROM (SELECT ts, src_call, list_sort(list(normalized_quality_max)) AS qs FROM records_1d GROUP BY ALL)
)
SELECT ts, receiver, avg((1 + len([d FOR d IN deciles IF d <= normalized_quality_max])) / 10) AS relative_quality,
       sum(n)::BIGINT AS buckets_1d,
       count(*) FILTER (normalized_quality_max < deciles[1]) AS reports_below_10,
       count(*) AS reports_total
FROM records_1d JOIN peers USING (ts, src_call)
GROUP BY ALL
