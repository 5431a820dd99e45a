-- uses: records_1d
WITH RECURSIVE centred AS MATERIALIZED (
    SELECT src_call, receiver, normalized_quality_max - avg(normalized_quality_max) OVER () AS q FROM records_1d
), sides AS MATERIALIZED (
    SELECT 'sender' AS side, src_call AS name, receiver AS partner, q FROM centred
    UNION ALL SELECT 'receiver', receiver, src_call, q FROM centred
), halves AS (
    SELECT 0 AS half, 'receiver' AS side, receiver AS name, count(*) AS records, 0::DOUBLE AS effect
    FROM centred GROUP BY receiver
    UNION ALL
    SELECT half + 1, s.side, s.name, count(*), sum(q - effect) / (count(*) + 1)
    FROM halves h JOIN sides s ON s.partner = h.name AND s.side <> h.side
    WHERE half < 20
    GROUP BY half, s.side, s.name
)
SELECT side, name, records, effect FROM halves WHERE half > 18
