-- uses: beacons
WITH cells AS (
    SELECT DISTINCT ON (lon, lat) lon, lat, rid,
           floor((lon - west) / cell_size) AS x, floor((north - lat) / cell_size) AS y, (y * width + x + 1)::BIGINT AS n
    FROM (SELECT DISTINCT lon, lat FROM beacons)
    JOIN (SELECT * EXCLUDE (cells) FROM elevations) ON cell_size > 0
    WHERE x >= 0 AND x < width AND y >= 0 AND y < height
    ORDER BY rid
)
SELECT b.* REPLACE (coalesce(elevation, nullif(metres, -32768)) AS elevation)
FROM beacons b
LEFT JOIN cells USING (lon, lat)
LEFT JOIN (SELECT rid, generate_subscripts(cells, 1) AS n, unnest(cells) AS metres FROM elevations) USING (rid, n)
