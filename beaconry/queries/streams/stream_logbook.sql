-- uses: flight_logbook
SELECT * EXCLUDE (str_date, str_takeoff, str_landing, str_duration) FROM flight_logbook
