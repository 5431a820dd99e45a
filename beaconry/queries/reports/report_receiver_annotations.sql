WITH steps AS (
    SELECT src_call, ts, receiver, senders_messages AS counter,
           row_number() OVER (PARTITION BY src_call ORDER BY ts, receiver, senders_messages NULLS FIRST) AS n
    FROM statuses
), pairs AS (
    SELECT b.*, a.receiver AS former, b.counter < a.counter AS fell
    FROM steps a JOIN steps b ON a.src_call = b.src_call AND b.n = a.n + 1
)
SELECT src_call, ts, 'server changed' AS event, former || ' to ' || receiver AS detail FROM pairs
WHERE former <> receiver
UNION ALL SELECT src_call, ts, 'reboot', NULL FROM pairs WHERE fell
