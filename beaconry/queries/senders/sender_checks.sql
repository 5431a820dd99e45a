-- uses: sender_devices, rival_devices, registry_refresh
WITH verdicts AS (
    SELECT src_call, source,
           if(s.registration IS NULL, 'WARNING', if(s.registration = r.registration, 'OK', 'ERROR')) AS verdict
    FROM sender_devices s JOIN registry_refresh r USING (address)
    WHERE r.registration <> ''
)
SELECT src_call, expiry_date, check_ddb_type, check_registration_type, check_address_type,
       if(address IN (SELECT address FROM rival_devices), 'ERROR', 'OK') AS check_duplicate,
       check_software, check_expiry, check_registration_unique,
       coalesce(said['OpenSky'], '') AS check_opensky,
       coalesce(said['WeGlide'], '') AS check_weglide,
       coalesce(said['Flarmnet'], '') AS check_flarmnet
FROM sender_devices
LEFT JOIN (SELECT src_call, map_from_entries(list((source, verdict))) AS said FROM verdicts GROUP BY ALL)
    USING (src_call)
