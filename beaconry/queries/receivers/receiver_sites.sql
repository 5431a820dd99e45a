-- uses: station_countries, load_airports
SELECT * EXCLUDE (a, metres), a.name AS airport_name, a.code AS airport_code, a.iso2 AS airport_iso2,
       if(metres < 2500, metres, NULL) AS airport_distance,
       string_split('N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW N', ' ')[
           1 + round(coalesce(airport_radial, 0) / 22.5)::INT] AS compass
FROM (
    SELECT s.*,
       2 * 6371008.77 * asin(sqrt(sin(radians(a.lat - s.lat) / 2) ** 2
           + cos(radians(s.lat)) * cos(radians(a.lat)) * sin(radians(a.lon - s.lon) / 2) ** 2)) AS metres,
       if(a.lon = s.lon AND a.lat = s.lat, NULL,
          (degrees(atan2(a.lon - s.lon, a.lat - s.lat)) + 360) % 360) AS airport_radial
    FROM (
        SELECT s.*, (
            SELECT arg_min(p, ((p.lon - s.lon) ** 2 + (p.lat - s.lat) ** 2, line_no))
            FROM load_airports p WHERE s.lon IS NOT NULL
        ) AS a
        FROM station_countries s
    ) s
)
