-- Down periods of every registered server: no flow-status event for longer than the timeout.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
),
ups AS (
    SELECT host, _ingest_time + to_microseconds({{timeout}}) AS until, _ingest_time AS since
    FROM telemetry
    WHERE sourcetype = 'nifi:api:flow_status' AND _ingest_time < {{end}}
      AND _ingest_time + to_microseconds({{timeout}}) > {{start}}
    UNION ALL
    SELECT host, {{start}}, {{start}} - to_microseconds({{timeout}}) FROM reg
),
gaps AS (
    SELECT host, until AS down_from, lead(since) OVER (PARTITION BY host ORDER BY since) AS up_at FROM ups
)
SELECT reg.host, reg.cluster, down_from, up_at,
       (epoch_us(coalesce(up_at, {{end}})) - epoch_us(down_from)) / 1000000.0::DOUBLE AS down_seconds
FROM gaps JOIN reg ON reg.host = gaps.host
WHERE coalesce(up_at, {{end}}) > down_from
