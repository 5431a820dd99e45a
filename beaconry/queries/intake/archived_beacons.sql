SELECT line_no, ts, p.src_call, p.dst_call, string_split(p.path, ',')[-1] AS receiver, p.time AS receiver_time, p.body,
       if(p.kind = '/', 'positions', 'statuses') AS target
FROM (
    SELECT *, regexp_extract(raw, '(?s)^([^>:]*)>([^,:]*),([^:]*):([/>])(\d{6}[hz])(.*)$',
                             ['src_call', 'dst_call', 'path', 'kind', 'time', 'body']) AS p
    FROM beacon_log
)
WHERE regexp_full_match(concat_ws(' ', p.src_call, p.dst_call, receiver, ''), '([A-Za-z0-9-]{1,9} ){3}')
  AND (p.kind = '>' OR (regexp_matches(p.body, '(?s)^\d\d[0-5]\d\.\d\d[NS].\d{3}[0-5]\d\.\d\d[EW].')
                        AND p.body[1:7] <= '9000.00' AND p.body[10:17] <= '18000.00'))
