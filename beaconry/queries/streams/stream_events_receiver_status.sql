-- uses: events_receiver_status
SELECT * FROM events_receiver_status
