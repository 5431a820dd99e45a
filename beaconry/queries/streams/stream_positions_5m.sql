-- uses: positions_5m
SELECT * FROM positions_5m
