-- uses: beacons
SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS ts, src_call, receiver, distance, normalized_quality, course,
       round_even(bearing, 0)::BIGINT AS degrees
FROM beacons
WHERE (by_aircraft OR dst_call IN ('OGFLR6', 'OGFLR7')) AND is_named AND plausibility = 0
  AND address + bearing + distance + normalized_quality IS NOT NULL
