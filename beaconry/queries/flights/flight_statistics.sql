-- uses: flight_logbook, beacons_with_elevation
SELECT f.src_call, takeoff_ts, landing_ts, epoch(landing_ts) - epoch(takeoff_ts) AS duration_s,
       count(*) AS messages, count(DISTINCT receiver_ts) AS beacons, count(DISTINCT receiver) AS receivers,
       max(speed) FILTER (plausibility = 0) AS speed_max,
       max(altitude) FILTER (plausibility = 0) AS altitude_max,
       max(altitude * 0.3048::DOUBLE - elevation) FILTER (plausibility = 0) AS height_max_m
FROM flight_logbook f
JOIN beacons_with_elevation b ON b.src_call = f.src_call AND receiver_ts BETWEEN takeoff_ts AND landing_ts
WHERE check_state = 'OK' AND by_aircraft
GROUP BY ALL
