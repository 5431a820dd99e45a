-- uses: access_log_labels
SELECT ts::DATE AS day, label, value, count(*) AS requests
FROM access_log_labels UNPIVOT (value FOR label IN (country, airport, sender, receiver))
WHERE ts IS NOT NULL
GROUP BY ALL
