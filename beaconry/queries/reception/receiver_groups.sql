-- uses: confirmations_1d
WITH RECURSIVE links AS MATERIALIZED (
    SELECT ts, receiver1 AS receiver, receiver2 AS other FROM confirmations_1d
    UNION SELECT ts, receiver2, receiver1 FROM confirmations_1d
), reached AS (
    SELECT ts, receiver, receiver AS member FROM links
    UNION SELECT r.ts, r.receiver, l.other FROM reached r JOIN links l ON l.ts = r.ts AND l.receiver = r.member
)
SELECT ts, receiver, min(member) AS group_id, count(*) AS group_size, neighbours
FROM reached JOIN (SELECT ts, receiver, count(*) AS neighbours FROM links GROUP BY ALL) USING (ts, receiver)
GROUP BY ALL
