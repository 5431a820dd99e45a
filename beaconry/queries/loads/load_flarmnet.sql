WITH decoded AS MATERIALIZED (
    SELECT line_no, array_to_string([chr(('0x' || substr(raw, 2 * i + 1, 2))::INT) FOR i IN range(86)], '') AS line
    FROM flarmnet_import
    WHERE regexp_full_match(raw, '[0-9a-fA-F]{172}')
)
SELECT ('0x' || line[1:6])::BIGINT AS address,
       trim(line[7:27], ' ') AS owner, trim(line[28:48], ' ') AS airport, trim(line[49:69], ' ') AS model,
       trim(line[70:76], ' ') AS registration, trim(line[77:79], ' ') AS cn, trim(line[80:86], ' ') AS radio
FROM decoded
WHERE regexp_full_match(line[1:6], '[0-9a-fA-F]{6}')
QUALIFY line_no = min(line_no) OVER (PARTITION BY address)
