-- uses: reporting_stations, statistics_receiver_15m
SELECT src_call,
       if(ts_last_position > TIMESTAMPTZ '2025-05-10 23:00:00Z', 'ONLINE', 'OFFLINE') AS online,
       if(ts_last_sender > TIMESTAMPTZ '2025-05-08 00:00:00Z', 'GOOD',
          if(ts_last_sender > TIMESTAMPTZ '2025-05-04 00:00:00Z', 'WARNING', 'BLIND')) AS sighted,
       range_m, coalesce(['BLIND', 'WARNING', 'GOOD'][1 + (range_m >= 10000)::INT + (range_m >= 25000)::INT],
           '') AS range_check,
       cpu_temp, coalesce(['OK', 'WARNING', 'ERROR'][1 + (cpu_temp >= 70)::INT + (cpu_temp >= 80)::INT],
           '') AS cpu_temp_check,
       rf_corr, coalesce(['OK', 'WARNING', 'ERROR'][1 + (ppm >= 10)::INT + (ppm >= 20)::INT], '') AS rf_corr_check
FROM reporting_stations
LEFT JOIN (
    SELECT receiver AS src_call, max(distance_confirmed) AS range_m
    FROM statistics_receiver_15m WHERE ts > TIMESTAMPTZ '2025-05-04 00:00:00Z' GROUP BY ALL
) USING (src_call)
LEFT JOIN (
    SELECT src_call, max(cpu_temperature) AS cpu_temp, avg(rf_correction_automatic) AS rf_corr,
           round(abs(rf_corr), 6) AS ppm
    FROM statuses WHERE ts > TIMESTAMPTZ '2025-05-04 00:00:00Z' GROUP BY src_call
) USING (src_call)
