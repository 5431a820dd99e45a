-- uses: original_address_15m
SELECT date_trunc('day', q.ts) AS ts, src_call, original_address,
       last(COLUMNS('^(ts_last|lon|lat|altitude|address_type|aircraft_type|is_stealth|is_notrack|address)$')
           ORDER BY q.ts),
       arg_max(COLUMNS('_version$'), q.ts),
       sum(messages)::BIGINT AS messages, count(*) AS buckets_15m
FROM original_address_15m q
GROUP BY ALL
