-- Collector lines holding the severity word (free text, not inside a longer word).
WITH l AS (
    SELECT _seq, host, _raw, coalesce(_time, _ingest_time) AS event_time
    FROM telemetry
    WHERE index = '_internal' AND lower(_raw) LIKE '%nifi log%'
      AND coalesce(_time, _ingest_time) >= {{start}} AND coalesce(_time, _ingest_time) < {{end}}
)
SELECT _seq, event_time, host, _raw FROM l
WHERE regexp_matches(_raw, {{severity_regex}})
