-- uses: station_heartbeats
SELECT DISTINCT ON (src_call) src_call, ts, cpu_temperature, noise, senders_signal_quality, good_senders_signal_quality
FROM station_heartbeats
ORDER BY ts DESC, cpu_temperature DESC, noise DESC, senders_signal_quality DESC, good_senders_signal_quality DESC
