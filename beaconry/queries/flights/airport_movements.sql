-- uses: events_takeoff, load_airports
SELECT src_call, receiver_ts, course, event, a.line_no AS airport_line_no, a.name AS airport_name,
       a.iso2 AS airport_iso2
FROM (
    SELECT e.*, (
        SELECT arg_min(p, ((p.lon - e.lon) ** 2 + (p.lat - e.lat) ** 2, line_no))
        FROM load_airports p WHERE e.lon IS NOT NULL
    ) AS a
    FROM events_takeoff e
) e
WHERE (e.altitude * 0.3048)::DOUBLE BETWEEN a.altitude - 100 AND a.altitude + 200
  AND 2 * 6371008.77 * asin(sqrt(sin(radians(a.lat - e.lat) / 2) ** 2
      + cos(radians(e.lat)) * cos(radians(a.lat)) * sin(radians(a.lon - e.lon) / 2) ** 2)) < 2500
