-- uses: sender_airports, station_countries, senders_latest, load_ddb
SELECT * FROM (
    SELECT 'airport' AS selector, airport_iso2 AS iso2, airport_name AS value FROM sender_airports
    UNION SELECT 'receiver', iso2, src_call FROM station_countries
    UNION SELECT 'sender', NULL, src_call FROM senders_latest
    UNION SELECT 'registration', NULL, registration FROM load_ddb
          WHERE NOT is_notrack AND NOT is_noident AND address IN (SELECT address FROM senders_latest)
)
WHERE value IS NOT NULL
