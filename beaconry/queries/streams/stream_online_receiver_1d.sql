-- uses: online_receiver_1d
SELECT * FROM online_receiver_1d
