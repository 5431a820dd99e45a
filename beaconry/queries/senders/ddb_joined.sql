-- uses: load_ddb, load_registrations, load_icao24bit
WITH matched AS MATERIALIZED (
    SELECT *,
           (SELECT min(row_no) FROM load_registrations
               WHERE try(regexp_full_match(registration, regex))) AS rule_row_no,
           (SELECT arg_min(iso2, row_no) FROM load_icao24bit WHERE address BETWEEN lower_limit
               AND upper_limit) AS block_iso2,
           (SELECT list(o.address ORDER BY o.address) FROM load_ddb o WHERE o.registration = d.registration) AS sharing
    FROM load_ddb d
)
SELECT address, registration, rule_row_no, r.iso2 AS registration_iso2, r.aircraft_types AS registration_types,
       block_iso2,
       sharing AS registration_addresses,
       coalesce(
           MAP {'2 Towplane': [2], '6 HangGlider': [6], '6 Paraglider': [7], '6 UFO': [10], '6 Balloon': [11],
                '6 Ground Station': [14, 15], '6 Unknown': [0]}[model_type || ' ' || model],
           MAP {1: [1, 2], 2: [2, 8, 9], 3: [2, 8], 4: [3], 5: [13]}[model_type]
       )::SMALLINT[] AS ddb_types,
       if(NOT regexp_matches(registration, '[A-Z0-9]{1,2}-[A-Z0-9]{3,4}|N[A-Z0-9]{1,5}'), 'ERROR',
          if(rule_row_no IS NULL, 'WARNING', 'OK')) AS check_valid,
       if(r.iso2 = block_iso2, 'OK', if(r.iso2 <> block_iso2, 'ERROR', '')) AS check_country,
       if(ddb_types IS NULL OR registration_types IS NULL, '',
          if(list_has_any(ddb_types, registration_types), 'OK', if(registration_types = [0], 'GENERIC', 'ERROR')))
              AS check_types
FROM matched LEFT JOIN load_registrations r ON r.row_no = rule_row_no
