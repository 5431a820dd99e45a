-- uses: beacons
WITH samples AS MATERIALIZED (
    SELECT receiver, distance, signal_quality AS y, log10(distance / 10000) AS x FROM beacons
    WHERE by_aircraft AND is_named AND plausibility = 0 AND isfinite(signal_quality) AND isfinite(distance)
        AND distance > 0
), lines AS (
    SELECT receiver, regr_intercept(y, x) AS signal_10km, regr_slope(y, x) AS slope FROM samples
    GROUP BY receiver
    HAVING count(*) >= 10 AND count(DISTINCT distance) > 1
)
SELECT receiver, count(*) AS samples, signal_10km, slope, sqrt(avg((y - signal_10km - slope * x) ** 2)) AS rmse
FROM samples JOIN lines USING (receiver)
GROUP BY receiver, signal_10km, slope
