-- uses: senders_latest, ddb_joined, load_ddb, load_opensky, load_weglide, load_flarmnet, load_lookups
SELECT src_call,
       coalesce([v FOR v IN [d.registration, o.registration, w.registration, f.registration] IF v <> ''][1],
           '') AS registration,
       coalesce([v FOR v IN [d.cn, w.cn, f.cn] IF v <> ''][1], '') AS cn,
       coalesce([v FOR v IN [d.model, o.model, w.model, f.model] IF v <> ''][1], '') AS model,
       coalesce(registration_iso2, block_iso2, '') AS iso2,
       if(regexp_full_match(iso2, '[A-Z][A-Z]'),
          chr(127397 + ascii(iso2)) || chr(127397 + ascii(iso2[2])), '') AS flag,
       h.manufacturer AS hardware_manufacturer, h.model AS hardware_model,
       CASE WHEN s.is_stealth THEN 'FLARM:STEALTH'
            WHEN s.is_notrack THEN 'FLARM:NOTRACK'
            WHEN d.address IS NULL THEN 'DDB:UNKNOWN'
            WHEN d.is_noident THEN 'DDB:NOIDENT'
            WHEN d.is_notrack THEN 'DDB:NOTRACK'
            WHEN regexp_full_match(d.registration, '(?s)[DF]-[Xx].{3}') OR starts_with(d.registration, 'X-')
                OR (d.registration IS NULL AND d.model_type BETWEEN 1 AND 4) THEN 'REG:NOIDENT'
            ELSE 'OK' END AS privacy
FROM senders_latest s
LEFT JOIN load_ddb d ON d.address = s.address
LEFT JOIN ddb_joined j ON j.address = s.address
LEFT JOIN load_opensky o ON o.address = s.address
LEFT JOIN load_weglide w ON w.address = s.address
LEFT JOIN load_flarmnet f ON f.address = s.address
LEFT JOIN load_lookups h ON h.hwver = s.hardware_version
