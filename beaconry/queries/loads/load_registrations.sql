SELECT row_no, cells[1] AS iso2, cells[2] AS regex, cells[3] AS description,
       [cell::SMALLINT FOR cell IN list_filter(cells[4:], lambda c: c <> '')] AS aircraft_types
FROM resource_rows
WHERE file_name = 'iso2_registration_regex.csv' AND len(cells) = 19 AND cells[1] IS NOT NULL AND cells[2] IS NOT NULL
  AND list_bool_and([regexp_full_match(coalesce(cell, ''), '\d{0,4}') FOR cell IN cells[4:]])
