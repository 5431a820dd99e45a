WITH records AS MATERIALIZED (SELECT line_no, raw::JSON AS doc FROM weglide_import WHERE json_valid(raw))
SELECT ('0x' || (doc ->> '$.id'))::BIGINT AS address,
       nullif(doc ->> '$.name', '') AS registration,
       nullif(doc ->> '$.competition_id', '') AS cn,
       nullif(doc ->> '$.aircraft.name', '') AS model,
       CASE WHEN regexp_full_match(doc ->> '$.until', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(Z|[+-]\d\d:\d\d)')
            THEN try_cast(doc ->> '$.until' AS TIMESTAMPTZ) END AS valid_until,
       nullif(doc ->> '$.user.name', '') AS pilot
FROM records
WHERE json_type(doc, '$.id') = 'VARCHAR' AND regexp_full_match(doc ->> '$.id', '[0-9a-fA-F]{1,6}')
QUALIFY line_no = min(line_no) OVER (PARTITION BY address)
