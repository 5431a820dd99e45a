-- uses: area_edges
SELECT gid, layer, code,
       max(polygon_no)::INT AS polygons,
       (count(DISTINCT (polygon_no, ring_no)) - max(polygon_no))::INT AS holes,
       (count(*) + count(DISTINCT (polygon_no, ring_no)))::INT AS vertices,
       min(a.lon) AS lon_min, max(a.lon) AS lon_max, min(a.lat) AS lat_min, max(a.lat) AS lat_max
FROM area_edges
GROUP BY ALL
