SELECT line_no, ts, version, server_ts, server, ip_address, port
FROM beacon_log
LEFT JOIN (
    SELECT line_no, part[3] AS version, part[9] AS server,
           try_strptime(array_to_string(part[4:7], ' '), '%d %b %Y %H:%M:%S')::TIMESTAMPTZ AS server_ts,
           split_part(part[10], ':', 1) AS ip_address, try_cast(split_part(part[10], ':', 2) AS INT) AS port
    FROM (SELECT *, string_split(raw, ' ') AS part FROM beacon_log)
    WHERE server_ts IS NOT NULL AND regexp_full_match(
        raw, '# [^ ]+ [^ ]+ \d\d? [A-Z][a-z][a-z] 2\d{3} \d\d:\d\d:\d\d GMT [^ ]+ (\d{1,3}\.){3}\d{1,3}:\d{1,5}')
) USING (line_no)
WHERE starts_with(raw, '#')
