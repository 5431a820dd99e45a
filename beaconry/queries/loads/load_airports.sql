SELECT min(line_no) AS line_no, name, code, country AS iso2,
       (i.lon[1:3]::DOUBLE + i.lon[4:9]::DOUBLE / 60) * if(i.lon[10] = 'W', -1, 1) AS lon,
       (i.lat[1:2]::DOUBLE + i.lat[3:8]::DOUBLE / 60) * if(i.lat[9] = 'S', -1, 1) AS lat,
       rtrim(elev, 'm')::DOUBLE AS altitude,
       i.style::SMALLINT AS style
FROM openaip_import i
WHERE regexp_full_match(i.lat, '\d{4}\.\d{3}[NS]') AND regexp_full_match(i.lon, '\d{5}\.\d{3}[EW]')
  AND regexp_full_match(elev, '-?\d+(\.\d+)?m') AND regexp_full_match(coalesce(i.style, '0'), '\d{1,4}')
GROUP BY name, code, country, i.lat, i.lon, elev, i.style, rwdir, rwlen, rwwidth, freq, description
