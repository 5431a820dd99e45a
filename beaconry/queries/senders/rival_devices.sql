-- uses: original_address_1d, load_lookups
SELECT *, count(*) OVER (PARTITION BY src_call) AS duplicates
FROM (
    SELECT src_call, original_address,
           last(COLUMNS('^(ts_last|lon|lat|altitude|address|aircraft_type|.*_version)$') ORDER BY ts),
           sum(messages)::BIGINT AS messages, count(*) AS days
    FROM original_address_1d SEMI JOIN load_lookups ON version = software_version
        AND ts_last <= expiry_date::TIMESTAMPTZ
    WHERE original_address IS NOT NULL
    GROUP BY ALL
)
WHERE least(messages, days) >= 3
QUALIFY duplicates > 1
