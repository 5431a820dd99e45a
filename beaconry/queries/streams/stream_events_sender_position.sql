-- uses: events_sender_position
SELECT * FROM events_sender_position
