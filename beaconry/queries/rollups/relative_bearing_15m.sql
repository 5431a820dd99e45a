-- uses: measured_directions
SELECT ts, src_call, receiver, ((degrees + 375 - course) % 360 // 30 * 30)::INT AS relative_bearing,
       max(distance) AS distance, max(normalized_quality) AS normalized_quality, count(*) AS messages
FROM measured_directions
GROUP BY ALL
