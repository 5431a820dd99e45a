SELECT * FROM (
    SELECT row_no, 'flarm_expiry' AS lookup, cells[1]::DOUBLE AS version,
           try_cast(cells[2] AS DATE) AS release_date, try_cast(cells[3] AS DATE) AS expiry_date
    FROM resource_rows
    WHERE file_name = 'flarm_expiry.csv' AND len(cells) = 3 AND regexp_full_match(cells[1], '\d+(\.\d+)?')
      AND regexp_full_match(cells[2], '\d{4}-\d\d-\d\d') AND regexp_full_match(cells[3], '\d{4}-\d\d-\d\d')
      AND release_date IS NOT NULL AND expiry_date IS NOT NULL
    UNION ALL BY NAME
    SELECT row_no, 'flarm_hardware' AS lookup, cells[1]::INT AS hwver,
           cells[2] AS devtype, cells[3] AS manufacturer, cells[4] AS model
    FROM resource_rows
    WHERE file_name = 'flarm_hardware.csv' AND len(cells) = 4 AND list_count(cells) = 4
      AND regexp_full_match(cells[1], '\d{1,4}')
    UNION ALL BY NAME
    SELECT row_no, 'receiver_setup' AS lookup, cells[1] AS receiver,
           cells[2] AS antenna, cells[3] AS rf_filter, cells[4] AS amplifier, cells[5] AS dongle
    FROM resource_rows
    WHERE file_name = 'receiver_setup.csv' AND len(cells) = 5 AND cells[1] IS NOT NULL
)
QUALIFY row_no = min(row_no) OVER (PARTITION BY lookup, version, hwver, receiver)
