-- uses: station_heartbeats
WITH heartbeats AS (
    SELECT DISTINCT ON (src_call, ts) src_call, ts, receiver, version, platform,
           coalesce(senders_messages, 0) AS counter
    FROM station_heartbeats
    WHERE version IS NOT NULL AND platform IS NOT NULL
    ORDER BY receiver DESC, version DESC, platform DESC, counter DESC
), coded AS (
    SELECT h.*, p.ts IS NULL AS is_first,
           coalesce((h.counter < p.counter)::INT + 2 * (h.receiver <> p.receiver)::INT
                    + 4 * (h.version <> p.version)::INT + 8 * (h.platform <> p.platform)::INT, 0) AS event
    FROM heartbeats h ASOF LEFT JOIN heartbeats p ON h.src_call = p.src_call AND h.ts > p.ts
)
SELECT e.src_call, e.ts, e.receiver, e.version, e.platform, max(h.counter) AS senders_messages,
       e.event::SMALLINT AS event
FROM heartbeats h ASOF JOIN (FROM coded WHERE is_first OR event > 0) e ON h.src_call = e.src_call AND h.ts >= e.ts
GROUP BY ALL
