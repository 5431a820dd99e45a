-- uses: archived_beacons
SELECT line_no, ts, coalesce(target, if(starts_with(raw, '#'), 'server_comments', 'errors')) AS target,
       src_call, dst_call, receiver, receiver_time, receiver_ts
FROM beacon_log
LEFT JOIN (
    SELECT line_no, target, src_call, dst_call, receiver, receiver_time,
           arg_min(moment, (abs(epoch(moment) - epoch(date_trunc('second', ts))), moment)) AS receiver_ts
    FROM (
        SELECT *, if(ends_with(receiver_time, 'h'),
                     try_strptime(strftime(ts + to_days(step), '%Y-%m-%d ') || receiver_time, '%Y-%m-%d %H%M%Sh'),
                     try_strptime(strftime(ts + to_months(step), '%Y-%m ') || receiver_time, '%Y-%m %d%H%Mz')
                  )::TIMESTAMPTZ AS moment
        FROM (SELECT *, unnest([-1, 0, 1]) AS step FROM archived_beacons)
    )
    GROUP BY ALL
) USING (line_no)
