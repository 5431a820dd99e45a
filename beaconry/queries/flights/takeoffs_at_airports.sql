-- uses: airport_movements, airport_timezones
SELECT m.*, tzid AS airport_tzid FROM airport_movements m JOIN airport_timezones ON line_no = airport_line_no
