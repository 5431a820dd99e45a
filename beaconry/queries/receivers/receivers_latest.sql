-- uses: positions_sender_1d, positions_receiver_1d, statuses_receiver_1d
SELECT src_call, max(COLUMNS(* EXCLUDE (src_call)))
FROM (
    SELECT receiver AS src_call,
           min(ts_first) AS ts_first_sender, max(ts_last) AS ts_last_sender, sum(messages)::BIGINT AS messages_sender
    FROM positions_sender_1d GROUP BY receiver
    UNION ALL BY NAME
    SELECT src_call,
           min(ts_first) AS ts_first_position, max(ts_last) AS ts_last_position,
           sum(messages)::BIGINT AS messages_position,
           last(COLUMNS('^(lon|lat|altitude)$') ORDER BY ts_last, receiver)
    FROM positions_receiver_1d GROUP BY src_call
    UNION ALL BY NAME
    SELECT src_call,
           min(ts_first) AS ts_first_status, max(ts_last) AS ts_last_status, sum(messages)::BIGINT AS messages_status,
           last(COLUMNS('version|platform') ORDER BY ts_last, receiver)
    FROM statuses_receiver_1d GROUP BY src_call
)
GROUP BY src_call
