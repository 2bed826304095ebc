-- Collector responses per bucket and status code, classed by the error codes (400 and up).
WITH l AS (
    SELECT _seq, host, _raw, coalesce(_time, _ingest_time) AS event_time
    FROM telemetry
    WHERE index = '_internal' AND lower(_raw) LIKE '%nifi log%'
      AND coalesce(_time, _ingest_time) >= {{start}} AND coalesce(_time, _ingest_time) < {{end}}
),
c AS (
    SELECT make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % {{span}}) + {{span}}) % {{span}})) AS bucket,
           TRY_CAST(nullif(regexp_extract(_raw, '(?i)status_code:\s*(\d*)', 1), '') AS INTEGER) AS status_code
    FROM l
)
SELECT bucket, status_code, CASE WHEN status_code >= 400 THEN 'ERROR' ELSE 'OK' END AS status, count(*)::BIGINT AS count
FROM c WHERE status_code IS NOT NULL GROUP BY ALL
