-- uses: reporting_stations, area_edges
WITH rings AS (
    SELECT src_call, gid, code, polygon_no, ring_no,
           count(*) FILTER ((a.lat > lat) <> (b.lat > lat)
                            AND lon < a.lon + (lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat)) % 2 = 1 AS inside,
           bool_or((b.lon - a.lon) * (lat - a.lat) = (b.lat - a.lat) * (lon - a.lon)
                   AND lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)) AS touches
    FROM reporting_stations
    JOIN area_edges ON layer = 'country' AND lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat)
    GROUP BY ALL
), hits AS (
    SELECT src_call, gid, code FROM rings GROUP BY src_call, gid, code,
           polygon_no HAVING max(ring_no) FILTER (inside) = 1
    EXCEPT SELECT src_call, gid, code FROM rings WHERE touches
)
SELECT src_call, lon, lat, iso2,
       if(regexp_full_match(iso2, '[A-Z][A-Z]'),
          chr(127397 + ascii(iso2)) || chr(127397 + ascii(iso2[2])), '') AS flag
FROM reporting_stations LEFT JOIN (SELECT src_call, arg_min(code, gid) AS iso2 FROM hits GROUP BY ALL) USING (src_call)
