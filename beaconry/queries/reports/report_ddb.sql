-- uses: sender_devices
SELECT src_call, aircraft_type, address_type, ddb_address_type, registration, model,
       ['GLIDERS', 'PLANES', 'ULTRALIGHTS', 'HELICOPTERS', 'DRONES/UAV', 'OTHERS'][model_type] AS category,
       if(regexp_full_match(home, '[A-Z][A-Z]'),
          chr(127397 + ascii(home)) || chr(127397 + ascii(home[2])), '') AS registration_flag,
       if(regexp_full_match(block, '[A-Z][A-Z]'),
          chr(127397 + ascii(block)) || chr(127397 + ascii(block[2])), '') AS block_flag,
       check_country, check_registration_type, check_registration_unique, check_address_type, check_ddb_type
FROM (SELECT *, registration_iso2 AS home, if(src_call[:3] IN ('ICA', 'PAW'), block_iso2, NULL) AS block
    FROM sender_devices)
WHERE is_public
