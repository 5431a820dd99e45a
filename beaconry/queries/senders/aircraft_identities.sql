-- uses: registry_refresh
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT a.address AS here, b.address AS there
    FROM registry_refresh a JOIN registry_refresh b USING (registration)
    WHERE registration <> ''
), reached AS (
    SELECT address, address AS member FROM registry_refresh
    UNION SELECT address, there FROM reached JOIN links ON here = member
)
SELECT r.address, min(member) AS identity_id, count(DISTINCT member) AS addresses,
       count(DISTINCT nullif(registration, '')) AS registrations
FROM reached r JOIN registry_refresh e ON e.address = member
GROUP BY ALL
