-- uses: senders_latest, ddb_joined, load_ddb, load_lookups
SELECT s.*, j.* EXCLUDE (address), d.model, d.model_type, d.address_type AS ddb_address_type, expiry_date,
       NOT d.is_notrack AND NOT d.is_noident AS is_public,
       expiry_date - DATE '2025-05-11' AS days_left,
       if(aircraft_type IS NULL OR ddb_types IS NULL, '',
          if(list_contains(ddb_types, aircraft_type), 'OK', if(ddb_types = [0], 'GENERIC', 'ERROR'))) AS check_ddb_type,
       if(aircraft_type IS NULL OR registration_types IS NULL, '',
          if(list_contains(registration_types, aircraft_type), 'OK',
             if(registration_types = [0], 'GENERIC', 'ERROR'))) AS check_registration_type,
       if(s.address_type IS NULL, '',
          if(s.address_type = d.address_type, 'OK', if(d.address_type IS NULL, 'UNKNOWN', 'ERROR')))
              AS check_address_type,
       if(expiry_date IS NOT NULL, 'OK', if(software_version IS NULL, '', 'ERROR')) AS check_software,
       if(days_left > 90, 'OK', if(days_left > 1, 'WARNING', if(days_left IS NULL, '', 'ERROR'))) AS check_expiry,
       if(len(registration_addresses) = 1, 'OK', 'ERROR') AS check_registration_unique
FROM senders_latest s
LEFT JOIN load_ddb d ON d.address = s.address
LEFT JOIN ddb_joined j ON j.address = s.address
LEFT JOIN load_lookups ON version = software_version
