-- JSON events whose payload is not valid JSON.
SELECT _seq, _ingest_time, host, sourcetype, octet_length(encode(_raw))::BIGINT AS raw_bytes
FROM telemetry
WHERE (sourcetype LIKE 'nifi:api:%' OR sourcetype LIKE 'nifi:reporting:%') AND NOT json_valid(_raw)
