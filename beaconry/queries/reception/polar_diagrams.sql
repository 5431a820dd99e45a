-- uses: radial_15m, relative_bearing_15m
WITH heard AS (
    SELECT 'receiver' AS side, receiver AS name, radial AS sector, src_call AS partner, distance, normalized_quality,
           messages
    FROM radial_15m
    UNION ALL
    SELECT 'sender', src_call, relative_bearing, receiver, distance, normalized_quality, messages
    FROM relative_bearing_15m
), blank AS (
    SELECT side, name, unnest(range(0, 360, 30))::INT AS sector
    FROM (SELECT DISTINCT side, name FROM heard WHERE sector BETWEEN 0 AND 330)
)
SELECT side, name, sector, max(distance) AS distance, max(normalized_quality) AS normalized_quality,
       coalesce(sum(messages), 0)::BIGINT AS messages, count(DISTINCT partner) AS partners
FROM blank LEFT JOIN heard USING (side, name, sector)
GROUP BY ALL
