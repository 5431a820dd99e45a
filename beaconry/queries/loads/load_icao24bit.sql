SELECT row_no, cells[1] AS iso2, ('0x' || cells[3])::BIGINT AS lower_limit, ('0x' || cells[4])::BIGINT AS upper_limit
FROM resource_rows
WHERE file_name = 'iso2_icao24bit.csv' AND len(cells) = 4 AND cells[1] <> ''
  AND regexp_full_match(cells[3], '[0-9a-fA-F]{1,6}') AND regexp_full_match(cells[4], '[0-9a-fA-F]{1,6}')
