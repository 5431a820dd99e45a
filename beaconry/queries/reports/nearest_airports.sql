-- uses: senders_latest, reporting_stations, load_airports
SELECT side, src_call, a.line_no AS airport_line_no, a.name AS airport_name, a.code AS airport_code,
       a.iso2 AS airport_iso2,
       if(regexp_full_match(a.iso2, '[A-Z][A-Z]'),
          chr(127397 + ascii(a.iso2)) || chr(127397 + ascii(a.iso2[2])), '') AS airport_flag,
       a.lon AS airport_lon, a.lat AS airport_lat, a.altitude AS airport_altitude, a.style AS airport_style
FROM (
    SELECT side, src_call, (
        SELECT arg_min(p, ((p.lon - s.lon) ** 2 + (p.lat - s.lat) ** 2, line_no))
        FROM load_airports p WHERE s.lon IS NOT NULL
    ) AS a
    FROM (
        SELECT 'sender' AS side, src_call, lon, lat FROM senders_latest
        UNION ALL SELECT 'receiver', src_call, lon, lat FROM reporting_stations
    ) s
)
