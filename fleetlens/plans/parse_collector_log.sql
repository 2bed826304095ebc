-- Typed fields of the collector's own log lines.
SELECT _seq, coalesce(_time, _ingest_time) AS event_time, host,
       nullif(regexp_extract(_raw, '(?i)([A-Za-z0-9_]+)\s+nifi log', 1), '') AS severity,
       nullif(regexp_extract(_raw, 'pid="([^"]*)"', 1), '') AS run_id,
       TRY_CAST(nullif(regexp_extract(_raw, '(?i)status_code:\s*(\d*)', 1), '') AS INTEGER) AS status_code,
       TRY_CAST(nullif(regexp_extract(_raw, '(?i)response_elapsed:\s*([0-9.eE+-]+)', 1), '') AS DOUBLE) AS response_elapsed,
       nullif(regexp_extract(_raw, '(?i)reason: ([^,]*)', 1), '') AS reason,
       nullif(trim(nullif(regexp_extract(_raw, '(?i)url:(.*)$', 1), '')), '') AS url
FROM telemetry
WHERE index = '_internal' AND lower(_raw) LIKE '%nifi log%'
