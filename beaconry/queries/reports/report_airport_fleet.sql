-- uses: sender_devices, sender_airports
SELECT src_call, airport_iso2, airport_name,
       if(aircraft_type BETWEEN 1 AND 15, [
           '(MOTOR)GLIDER', 'TOWPLANE', 'HELICOPTER', 'SKYDIVER', 'DROPPLANE', 'HANGGLIDER', 'PARAGLIDER', 'PLANE',
           'JET', 'UFO', 'BALLOON', 'AIRSHIP', 'UAV', 'GROUND SUPPORT', 'STATIC OBJECT'
       ][aircraft_type], '???') AS aircraft,
       registration, model, software_version, expiry_date,
       check_registration_type, check_registration_unique, check_ddb_type, check_expiry
FROM sender_devices JOIN sender_airports USING (src_call)
