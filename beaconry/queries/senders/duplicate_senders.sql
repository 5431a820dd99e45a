-- uses: rival_devices, load_airports
SELECT d.* EXCLUDE (a), a.name AS airport_name, a.iso2 AS airport_iso2,
       2 * 6371008.77 * asin(sqrt(sin(radians(a.lat - d.lat) / 2) ** 2
           + cos(radians(d.lat)) * cos(radians(a.lat)) * sin(radians(a.lon - d.lon) / 2) ** 2)) AS airport_distance,
       if(a.lon = d.lon AND a.lat = d.lat, NULL,
          (degrees(atan2(a.lon - d.lon, a.lat - d.lat)) + 360) % 360) AS airport_radial
FROM (
    SELECT d.*, (
        SELECT arg_min(p, ((p.lon - d.lon) ** 2 + (p.lat - d.lat) ** 2, line_no))
        FROM load_airports p WHERE d.lon IS NOT NULL
    ) AS a
    FROM rival_devices d
) d
