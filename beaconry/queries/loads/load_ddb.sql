SELECT ('0x' || device_id)::BIGINT AS address,
       list_position(['I', 'F', 'O'], device_type)::SMALLINT AS address_type,
       nullif(aircraft_model, '') AS model,
       CASE WHEN regexp_full_match(aircraft_type, '[0-9]{1,4}') THEN aircraft_type::SMALLINT END AS model_type,
       nullif(registration, '') AS registration,
       nullif(cn, '') AS cn,
       tracked = 'N' AS is_notrack,
       identified = 'N' AS is_noident
FROM ddb_import
WHERE regexp_full_match(device_id, '[0-9a-fA-F]{1,6}') AND tracked IS NOT NULL AND identified IS NOT NULL
QUALIFY line_no = min(line_no) OVER (PARTITION BY address)
