-- uses: load_ddb, load_opensky, load_weglide, load_flarmnet
SELECT source, address, printf('%06X', address) AS hex_address, registration, cn, model
FROM (
    SELECT 'DDB' AS source, address, registration, cn, model FROM load_ddb
    UNION ALL SELECT 'OpenSky', address, registration, NULL, model FROM load_opensky
    UNION ALL SELECT 'WeGlide', address, registration, cn, model FROM load_weglide
    UNION ALL SELECT 'Flarmnet', address, registration, nullif(cn, ''), model FROM load_flarmnet
)
