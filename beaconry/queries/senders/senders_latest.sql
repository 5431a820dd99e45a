-- uses: original_address_1d
SELECT src_call, list_sort(list(DISTINCT original_address) FILTER (original_address IS NOT NULL)) AS original_addresses,
       last(COLUMNS('^(ts_last|lon|lat|altitude)$') ORDER BY n),
       arg_max(COLUMNS('^(address_type|aircraft_type|is_stealth|is_notrack|address|.*_version)$'), n),
       sum(messages)::BIGINT AS messages, sum(buckets_15m)::BIGINT AS buckets_15m, count(*) AS buckets_1d
FROM (SELECT *, row_number() OVER (ORDER BY ts_last, original_address NULLS FIRST) AS n FROM original_address_1d)
GROUP BY src_call
