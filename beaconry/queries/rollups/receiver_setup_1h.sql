WITH latest AS (
    SELECT date_trunc('hour', ts) AS hour, src_call,
           regexp_extract(unparsed, '^(antenna|filter|amplifier|dongle|club|email|website|note): ', 1) AS tag,
           substr(unparsed, length(tag) + 3) AS value
    FROM positions
    WHERE dst_call IN ('OGNSDR', 'OGNSXR') AND tag <> ''
    QUALIFY row_number() OVER (PARTITION BY hour, src_call, tag ORDER BY ts DESC, value DESC) = 1
)
SELECT hour AS ts, src_call,
       max(value) FILTER (tag = 'antenna') AS antenna, max(value) FILTER (tag = 'filter') AS rf_filter,
       max(value) FILTER (tag = 'amplifier') AS amplifier, max(value) FILTER (tag = 'dongle') AS dongle,
       max(value) FILTER (tag = 'club') AS club, max(value) FILTER (tag = 'email') AS email,
       max(value) FILTER (tag = 'website') AS website, max(value) FILTER (tag = 'note') AS note
FROM latest
GROUP BY ALL
