-- uses: airport_movements
SELECT receiver_ts::DATE AS day, airport_line_no, airport_name, airport_iso2,
       count(*) FILTER (event % 2 = 0) AS takeoffs, count(*) FILTER (event % 2 = 1) AS landings,
       count(DISTINCT src_call) AS aircraft, min(receiver_ts) AS first_ts, max(receiver_ts) AS last_ts
FROM airport_movements
GROUP BY ALL
