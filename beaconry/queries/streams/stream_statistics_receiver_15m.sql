-- uses: statistics_receiver_15m
SELECT * FROM statistics_receiver_15m
