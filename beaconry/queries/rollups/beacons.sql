SELECT * EXCLUDE (location),
       CASE WHEN location.lat IS NOT NULL THEN location.lon END AS lon,
       CASE WHEN location.lon IS NOT NULL THEN location.lat END AS lat,
       dst_call IN ('OGFLR', 'OGNFNT', 'OGNTRK') AS by_aircraft,
       dst_call = 'OGNSDR' OR (dst_call = 'APRS' AND starts_with(receiver, 'GLIDERN')) AS by_station,
       NOT starts_with(src_call, 'RND') AS is_named
FROM positions
