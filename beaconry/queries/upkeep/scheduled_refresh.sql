-- uses: positions_5m, events_receiver_status, events_receiver_position, events_sender_position, events_takeoff
-- uses: flight_logbook, confirmations_1d, records_1d, rankings_1d, receiver_ranking, sender_relative_qualities
-- uses: receiver_relative_qualities, duplicate_senders, senders_joined, receivers_joined
SELECT 'positions_5m' AS table_name, count(*) AS row_count FROM positions_5m
UNION ALL SELECT 'events_receiver_status', count(*) FROM events_receiver_status
UNION ALL SELECT 'events_receiver_position', count(*) FROM events_receiver_position
UNION ALL SELECT 'events_sender_position', count(*) FROM events_sender_position
UNION ALL SELECT 'events_takeoff', count(*) FROM events_takeoff
UNION ALL SELECT 'flight_logbook', count(*) FROM flight_logbook
UNION ALL SELECT 'confirmations_1d', count(*) FROM confirmations_1d
UNION ALL SELECT 'records_1d', count(*) FROM records_1d
UNION ALL SELECT 'rankings_1d', count(*) FROM rankings_1d
UNION ALL SELECT 'receiver_ranking', count(*) FROM receiver_ranking
UNION ALL SELECT 'sender_relative_qualities', count(*) FROM sender_relative_qualities
UNION ALL SELECT 'receiver_relative_qualities', count(*) FROM receiver_relative_qualities
UNION ALL SELECT 'duplicate_senders', count(*) FROM duplicate_senders
UNION ALL SELECT 'senders_joined', count(*) FROM senders_joined
UNION ALL SELECT 'receivers_joined', count(*) FROM receivers_joined
