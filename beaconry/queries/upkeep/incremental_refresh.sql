-- uses: fill_elevations, positions_5m, duplicate_senders, events_receiver_status, events_receiver_position
-- uses: events_sender_position, records_1d, rankings_1d, receiver_ranking, senders_joined, receivers_joined
SELECT table_name, row_count, coalesce(total, 0)::DOUBLE AS total
FROM (
    SELECT 'fill_elevations', count(*), sum(elevation) FROM fill_elevations
    UNION ALL SELECT 'positions_5m', count(*), sum(messages) FROM positions_5m
    UNION ALL SELECT 'duplicate_senders', count(*), sum(messages) FROM duplicate_senders
    UNION ALL SELECT 'events_receiver_status', count(*), sum(event) FROM events_receiver_status
    UNION ALL SELECT 'events_receiver_position', count(*), sum(event) FROM events_receiver_position
    UNION ALL SELECT 'events_sender_position', count(*), sum(event) FROM events_sender_position
    UNION ALL SELECT 'records_1d', count(*), sum(distance_min) FROM records_1d
    UNION ALL SELECT 'rankings_1d', count(*), sum(distance_max) FROM rankings_1d
    UNION ALL SELECT 'receiver_ranking', count(*), sum(points) FROM receiver_ranking
    UNION ALL SELECT 'senders_joined', count(*), sum(records_distance_max) FROM senders_joined
    UNION ALL SELECT 'receivers_joined', count(*), sum(range_m) FROM receivers_joined
) AS figures(table_name, row_count, total)
