-- uses: valid_areas, load_airports, load_icao24bit, load_registrations, load_lookups
SELECT 'countries' AS table_name, count(*) AS row_count FROM valid_areas WHERE layer = 'country'
UNION ALL SELECT 'timezones', count(*) FROM valid_areas WHERE layer = 'timezone'
UNION ALL SELECT 'airports', count(*) FROM load_airports
UNION ALL SELECT 'icao24bit', count(*) FROM load_icao24bit
UNION ALL SELECT 'registrations', count(*) FROM load_registrations
UNION ALL SELECT 'flarm_expiry', count(version) FROM load_lookups
UNION ALL SELECT 'flarm_hardware', count(hwver) FROM load_lookups
UNION ALL SELECT 'receiver_setup', count(receiver) FROM load_lookups
UNION ALL SELECT 'elevations', count(*) FROM elevations
