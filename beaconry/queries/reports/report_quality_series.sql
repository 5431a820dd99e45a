-- uses: positions_sender_1d, station_heartbeats
SELECT *
FROM (SELECT ts, receiver, max(normalized_quality_max) AS normalized_quality FROM positions_sender_1d GROUP BY ALL)
FULL JOIN (
    SELECT date_trunc('day', ts) AS ts, src_call AS receiver, max(COLUMNS('noise|signal_quality'))
    FROM station_heartbeats GROUP BY ALL
) USING (ts, receiver)
