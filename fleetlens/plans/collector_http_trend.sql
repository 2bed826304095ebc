-- Collector responses per bucket as OK (200) and ERROR (404), zero-filled.
WITH l AS (
    SELECT _seq, host, _raw, coalesce(_time, _ingest_time) AS event_time
    FROM telemetry
    WHERE index = '_internal' AND lower(_raw) LIKE '%nifi log%'
      AND coalesce(_time, _ingest_time) >= {{start}} AND coalesce(_time, _ingest_time) < {{end}}
),
c AS (
    SELECT make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % {{span}}) + {{span}}) % {{span}})) AS bucket,
           CASE TRY_CAST(nullif(regexp_extract(_raw, '(?i)status_code:\s*(\d*)', 1), '') AS INTEGER)
                WHEN 200 THEN 'OK' WHEN 404 THEN 'ERROR' END AS status
    FROM l WHERE lower(_raw) LIKE '%status_code%'
),
grid AS (
    SELECT make_timestamp(us) AS bucket
    FROM generate_series(
        epoch_us({{start}}) - (((epoch_us({{start}}) % {{span}}) + {{span}}) % {{span}}),
        epoch_us({{end}}) - 1 - (((epoch_us({{end}}) - 1) % {{span}} + {{span}}) % {{span}}),
        {{span}}) AS g(us)
),
s AS (SELECT unnest(['OK', 'ERROR']) AS status),
n AS (SELECT bucket, status, count(*) AS n FROM c WHERE status IS NOT NULL GROUP BY ALL)
SELECT grid.bucket, s.status, coalesce(n.n, 0)::BIGINT AS count
FROM grid CROSS JOIN s LEFT JOIN n ON n.bucket = grid.bucket AND n.status = s.status
