-- Bulletins per host over 5-minute windows starting every minute.
WITH b AS (
    SELECT host, epoch_us(_ingest_time) - (((epoch_us(_ingest_time) % 60000000) + 60000000) % 60000000) AS m
    FROM telemetry WHERE sourcetype = 'nifi:reporting:bulletin' AND host IS NOT NULL
),
w AS (SELECT host, unnest(range(m - 240000000, m + 1, 60000000)) AS s FROM b)
SELECT make_timestamp(s) AS window_start, host, count(*)::BIGINT AS count FROM w
GROUP BY ALL
