-- uses: station_countries, report_receiver_overview
SELECT src_call, iso2, flag, row_number() OVER (PARTITION BY iso2 ORDER BY src_call) AS seq,
       online, sighted, range_check, quality_check
FROM station_countries JOIN report_receiver_overview USING (src_call)
WHERE iso2 IS NOT NULL
