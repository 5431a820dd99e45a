WITH polygons AS (SELECT gid, unnest(geom) AS polygon FROM boundaries),
rings AS (SELECT gid, unnest(polygon) AS ring FROM polygons),
vertices AS (SELECT gid, unnest(ring) AS vertex FROM rings)
SELECT * FROM boundaries
WHERE layer IN ('country', 'timezone') AND code IS NOT NULL AND len(geom) > 0
  AND gid NOT IN (SELECT gid FROM polygons WHERE coalesce(len(polygon), 0) = 0)
  AND gid NOT IN (SELECT gid FROM rings WHERE coalesce(len(ring), 0) < 4 OR ring[1] IS DISTINCT FROM ring[-1])
  AND gid NOT IN (SELECT gid FROM vertices WHERE vertex.lon IS NULL OR vertex.lat IS NULL)
