-- Reporting hosts missing from the registry.
SELECT host, count(*)::BIGINT AS events, min(_ingest_time) AS first_seen, max(_ingest_time) AS last_seen
FROM telemetry
WHERE lower(sourcetype) LIKE 'nifi%' AND index <> '_internal'
  AND _ingest_time >= {{start}} AND _ingest_time < {{end}}
  AND host IS NOT NULL AND host <> ''
  AND host NOT IN (SELECT host FROM instances WHERE host IS NOT NULL)
GROUP BY host
