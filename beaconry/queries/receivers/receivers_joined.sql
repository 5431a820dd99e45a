-- uses: reporting_stations, receiver_sites, receiver_equipment, receiver_health, events_receiver_status
-- uses: events_receiver_position
SELECT src_call, s.lon, s.lat, iso2, airport_name, airport_distance, version, platform,
       antenna, rf_filter, amplifier, dongle, online, sighted, range_m, range_check, cpu_temp_check, rf_corr_check,
       reboots, server_changes, version_changes, platform_changes, altitude_changes, location_changes,
       coalesce(['OK', 'WARNING', 'ERROR'][1 + (reboots >= 14)::INT + (reboots >= 28)::INT], '') AS reboots_check,
       coalesce(['OK', 'WARNING', 'ERROR'][1 + (server_changes >= 28)::INT + (server_changes >= 56)::INT], '')
           AS server_changes_check,
       coalesce(['OK', 'WARNING'][1 + sign(altitude_changes)], '') AS altitude_changes_check,
       coalesce(['OK', 'ERROR'][1 + sign(location_changes)], '') AS location_changes_check
FROM receiver_sites s
JOIN reporting_stations USING (src_call)
JOIN receiver_equipment USING (src_call)
JOIN receiver_health USING (src_call)
LEFT JOIN (
    SELECT src_call, sum(event % 2)::BIGINT AS reboots, sum(event // 2 % 2)::BIGINT AS server_changes,
           sum(event // 4 % 2)::BIGINT AS version_changes, sum(event // 8)::BIGINT AS platform_changes
    FROM events_receiver_status WHERE ts > TIMESTAMPTZ '2025-05-04 00:00:00Z' GROUP BY ALL
) USING (src_call)
LEFT JOIN (
    SELECT src_call, sum(event % 2)::BIGINT AS altitude_changes, sum(event // 2)::BIGINT AS location_changes
    FROM events_receiver_position WHERE ts > TIMESTAMPTZ '2025-05-04 00:00:00Z' GROUP BY ALL
) USING (src_call)
