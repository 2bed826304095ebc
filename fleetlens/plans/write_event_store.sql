-- Every event with its store partition date (UTC date of event time, else ingest time).
SELECT _time, _ingest_time, _seq, index, host, source, sourcetype, _raw,
       CAST(timezone('UTC', coalesce(_time, _ingest_time)) AS DATE) AS date
FROM telemetry
