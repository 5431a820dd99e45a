-- uses: load_airports, area_edges
WITH rings AS (
    SELECT line_no, gid, e.code, polygon_no, ring_no,
           count(*) FILTER ((a.lat > lat) <> (b.lat > lat)
                            AND lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)) % 2 = 1 AS inside,
           bool_or((b.lon - a.lon) * (lat - a.lat) = (b.lat - a.lat) * (lon - a.lon)
                   AND lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)) AS touches
    FROM load_airports
    JOIN area_edges e ON layer = 'timezone' AND lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
    GROUP BY ALL
), hits AS (
    SELECT line_no, gid, code FROM rings
    GROUP BY line_no, gid, code, polygon_no
    HAVING bool_or(touches) OR max(ring_no) FILTER (inside) = 1
)
SELECT line_no, name, lon, lat, (SELECT arg_min(h.code, gid) FROM hits h WHERE h.line_no = p.line_no) AS tzid
FROM load_airports p
