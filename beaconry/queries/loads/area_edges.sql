-- uses: valid_areas
WITH polygons AS (
    SELECT gid, layer, code, generate_subscripts(geom, 1) AS polygon_no, unnest(geom) AS polygon FROM valid_areas
), rings AS (
    SELECT * EXCLUDE (polygon), generate_subscripts(polygon, 1) AS ring_no, unnest(polygon) AS ring FROM polygons
)
SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings
