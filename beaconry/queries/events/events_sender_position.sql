-- uses: beacons
WITH sent AS (
    SELECT DISTINCT ON (src_call, ts) src_call, ts, address_type, aircraft_type, is_stealth, is_notrack, address,
           software_version, hardware_version, original_address
    FROM beacons
    WHERE by_aircraft AND is_named AND address IS NOT NULL
    ORDER BY address_type DESC, aircraft_type DESC, is_stealth DESC, is_notrack DESC, address DESC,
             software_version DESC, hardware_version DESC, original_address DESC
), filled AS MATERIALIZED (
    SELECT s.* EXCLUDE (software_version, hardware_version, original_address),
           v.software_version, v.hardware_version, v.original_address,
           [s.address_type, s.aircraft_type, s.is_stealth::INT, s.is_notrack::INT, s.address,
            v.software_version, v.hardware_version, v.original_address] AS attributes,
           row_number() OVER (PARTITION BY s.src_call ORDER BY s.ts) AS n
    FROM sent s
    ASOF LEFT JOIN (FROM sent WHERE coalesce(software_version, hardware_version, original_address) IS NOT NULL) v
      ON s.src_call = v.src_call AND s.ts >= v.ts
)
SELECT b.* EXCLUDE (attributes, n),
       CASE WHEN one_back.address_type IS NULL THEN 0
            WHEN two_back.address_type IS NOT NULL THEN list_sum([
                1 << (i - 1) FOR i IN range(1, 9)
                IF b.attributes[i] IS NOT NULL AND b.attributes[i] IS DISTINCT FROM one_back.attributes[i]
                   AND (i > 5 OR (one_back.attributes[i] = two_back.attributes[i]
                       AND b.attributes[i] = ahead.attributes[i]))
            ]) END::SMALLINT AS event
FROM filled b
LEFT JOIN filled one_back ON one_back.src_call = b.src_call AND one_back.n = b.n - 1
LEFT JOIN filled two_back ON two_back.src_call = b.src_call AND two_back.n = b.n - 2
LEFT JOIN filled ahead ON ahead.src_call = b.src_call AND ahead.n = b.n + 1
WHERE event IS NOT NULL
