-- Collector responses per 5-minute bucket as OK (200) and ERROR (404).
WITH c AS (
    SELECT make_timestamp(epoch_us(_ingest_time) - (((epoch_us(_ingest_time) % 300000000) + 300000000) % 300000000)) AS bucket,
           CASE TRY_CAST(nullif(regexp_extract(_raw, '(?i)status_code:\s*(\d*)', 1), '') AS INTEGER)
                WHEN 200 THEN 'OK' WHEN 404 THEN 'ERROR' END AS status
    FROM telemetry
    WHERE index = '_internal' AND lower(_raw) LIKE '%nifi log%' AND lower(_raw) LIKE '%status_code%'
)
SELECT bucket, status, count(*)::BIGINT AS count FROM c WHERE status IS NOT NULL
GROUP BY ALL
