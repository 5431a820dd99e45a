-- uses: reporting_stations, receiver_setup_1h, load_lookups
SELECT DISTINCT ON (src_call) * EXCLUDE (ts)
FROM (
    SELECT src_call, false AS self_reported, antenna, rf_filter, amplifier, dongle
    FROM reporting_stations LEFT JOIN load_lookups ON receiver = src_call
    UNION ALL BY NAME
    SELECT *, true AS self_reported FROM receiver_setup_1h SEMI JOIN reporting_stations USING (src_call)
)
ORDER BY self_reported DESC, ts DESC
