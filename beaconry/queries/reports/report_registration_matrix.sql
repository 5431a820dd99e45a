-- uses: sender_devices, load_registrations
SELECT src_call, registration, regex, description,
       x[1] AS type_0, x[2] AS type_1, x[3] AS type_2, x[4] AS type_3, x[5] AS type_4, x[6] AS type_5,
       x[7] AS type_6, x[8] AS type_7, x[9] AS type_8, x[10] AS type_9, x[11] AS type_10, x[12] AS type_11,
       x[13] AS type_12, x[14] AS type_13, x[15] AS type_14, x[16] AS type_15,
       CASE WHEN aircraft_type IS NULL OR registration_types IS NULL THEN 'UNKNOWN'
            WHEN list_contains(registration_types, aircraft_type) THEN 'YES'
            WHEN coalesce(list_max(registration_types), 0) = 0 THEN 'JOKER'
            ELSE 'NO' END AS verdict
FROM (SELECT *, [if(list_contains(registration_types, i), 'X', '') FOR i IN range(16)] AS x FROM sender_devices)
LEFT JOIN load_registrations ON row_no = rule_row_no
WHERE is_public
