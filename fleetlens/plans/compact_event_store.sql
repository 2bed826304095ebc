-- Events that differ in nothing but their ingest time, once, with the least of those times.
WITH once AS (
    SELECT _time, min(_ingest_time) AS _ingest_time, _seq, index, host, source, sourcetype, _raw
    FROM telemetry GROUP BY _time, _seq, index, host, source, sourcetype, _raw
)
SELECT *, coalesce(_time, _ingest_time)::DATE AS date FROM once
