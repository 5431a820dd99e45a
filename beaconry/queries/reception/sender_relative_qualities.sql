-- uses: records_1d
WITH peers AS (SELECT ts, receiver, list_sort(list(normalized_quality_max)) AS qs FROM records_1d GROUP BY ALL)
SELECT ts, src_call, avg((normalized_quality_max - qs[1]) / (qs[-1] - qs[1])) AS relative_quality,
       sum(len(qs))::BIGINT AS buckets_1d,
       count(*) FILTER (normalized_quality_max <= qs[(len(qs) + 9) // 10]) AS reports_below_10,
       count(*) AS reports_total
FROM records_1d JOIN peers USING (ts, receiver)
WHERE qs[1] <> qs[-1]
GROUP BY ALL
