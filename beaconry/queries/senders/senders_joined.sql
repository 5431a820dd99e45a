-- uses: senders_latest, sender_identity, sender_checks, load_airports, airport_movements, records_1d
SELECT src_call, ts_last, s.lon, s.lat, address, aircraft_type, software_version,
       registration, cn, model, i.iso2, privacy, COLUMNS('^check_'),
       a.name AS airport_name, a.iso2 AS airport_iso2,
       2 * 6371008.77 * asin(sqrt(sin(radians(a.lat - s.lat) / 2) ** 2
           + cos(radians(s.lat)) * cos(radians(a.lat)) * sin(radians(a.lon - s.lon) / 2) ** 2)) AS airport_distance,
       if(a.lon = s.lon AND a.lat = s.lat, NULL,
          (degrees(atan2(a.lon - s.lon, a.lat - s.lat)) + 360) % 360) AS airport_radial,
       takeoff_airport, takeoff_iso2, COLUMNS('^records_')
FROM (
    SELECT s.*, (
        SELECT arg_min(p, ((p.lon - s.lon) ** 2 + (p.lat - s.lat) ** 2, line_no))
        FROM load_airports p WHERE s.lon IS NOT NULL
    ) AS a
    FROM senders_latest s
) s
JOIN sender_identity i USING (src_call)
JOIN sender_checks USING (src_call)
LEFT JOIN (
    SELECT DISTINCT ON (src_call) src_call, airport_name AS takeoff_airport, airport_iso2 AS takeoff_iso2
    FROM airport_movements WHERE event % 2 = 0 ORDER BY receiver_ts DESC
) USING (src_call)
LEFT JOIN (
    SELECT src_call, min(distance_min) AS records_distance_min, max(distance_max) AS records_distance_max,
           min(normalized_quality_min) AS records_quality_min, max(normalized_quality_max) AS records_quality_max
    FROM records_1d
    WHERE src_call[:3] IN ('ICA', 'FLR') AND DATE '2025-05-11' - ts::DATE BETWEEN 0 AND 30
    GROUP BY ALL
) USING (src_call)
