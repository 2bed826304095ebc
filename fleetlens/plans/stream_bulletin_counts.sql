-- Bulletins per host per 5-minute bucket, for buckets the watermark (newest ingest time of these rows less 10 minutes) has closed.
WITH b AS (
  SELECT make_timestamp(epoch_us(_ingest_time) - (((epoch_us(_ingest_time) % 300000000) + 300000000) % 300000000)) AS bucket,
         host
  FROM telemetry
  WHERE sourcetype = 'nifi:reporting:bulletin' AND host IS NOT NULL
)
SELECT bucket, host, count(*)::BIGINT AS count
FROM b
GROUP BY bucket, host
HAVING bucket + INTERVAL 5 MINUTE <= timezone('UTC', (SELECT max(_ingest_time) - INTERVAL 10 MINUTE FROM telemetry WHERE sourcetype = 'nifi:reporting:bulletin' AND host IS NOT NULL))
