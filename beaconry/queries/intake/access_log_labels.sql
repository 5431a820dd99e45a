SELECT line_no,
       CASE WHEN regexp_full_match(logged, '\d\d/[A-Z][a-z]{2}/\d{4}(:\d\d){3} [+-]\d{4}')
                 AND try_strptime(logged[:20], '%d/%b/%Y:%H:%M:%S') IS NOT NULL
            THEN try_strptime(logged, '%d/%b/%Y:%H:%M:%S %z') END AS ts,
       nullif(regexp_extract(referer, 'var-sel_country=([[:alnum:]]+)', 1), '') AS country,
       nullif(regexp_extract(referer, 'var-sel_airport=([[:alnum:]%-]+)', 1), '') AS airport,
       nullif(regexp_extract(referer, 'var-sel_sender=([[:upper:][:digit:]]+)', 1), '') AS sender,
       nullif(regexp_extract(referer, 'var-sel_receiver=([[:alnum:]]+)', 1), '') AS receiver
FROM (
    SELECT line_no, doc ->> '$.time_local' AS logged, doc ->> '$.http_referer' AS referer
    FROM (SELECT line_no, if(json_valid(raw), raw, NULL) AS doc FROM access_log)
)
