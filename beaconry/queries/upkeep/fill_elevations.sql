-- uses: beacons_with_elevation
SELECT ts, src_call, receiver, lon, lat, elevation FROM beacons_with_elevation
