-- Distinct hosts sending server telemetry in the range.
SELECT DISTINCT host FROM telemetry
WHERE lower(sourcetype) LIKE 'nifi%' AND index <> '_internal'
  AND _ingest_time >= {{start}} AND _ingest_time < {{end}}
  AND host IS NOT NULL AND host <> ''
