-- uses: load_ddb, load_icao24bit
SELECT address, address_type, row_no AS block_row_no, iso2 AS block_iso2, lower_limit, upper_limit
FROM load_ddb LEFT JOIN load_icao24bit ON address BETWEEN lower_limit AND upper_limit
QUALIFY row_number() OVER (PARTITION BY address ORDER BY row_no) = 1
