-- Stored events of any index but the collector's, any sourcetype.
SELECT _time, _ingest_time, _seq, index, host, source, sourcetype, _raw
FROM telemetry
WHERE index IS NOT NULL AND sourcetype IS NOT NULL AND index <> '_internal'
