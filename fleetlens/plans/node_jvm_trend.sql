-- Largest garbage-collection count and time per bucket and collector for the node with most diagnostics.
WITH node AS (
    SELECT host FROM telemetry WHERE sourcetype = 'nifi:api:system_diagnostics' AND host IS NOT NULL
    GROUP BY host ORDER BY count(*) DESC, host ASC LIMIT 1
),
d AS (
    SELECT _ingest_time AS event_time,
           json_transform(_raw, '{"systemDiagnostics":{"aggregateSnapshot":{"garbageCollection":[{"name":"VARCHAR","collectionCount":"VARCHAR","collectionMillis":"VARCHAR"}]}}}')
             .systemDiagnostics.aggregateSnapshot.garbageCollection AS gc
    FROM telemetry
    WHERE sourcetype = 'nifi:api:system_diagnostics' AND json_valid(_raw) AND host = (SELECT host FROM node)
      AND _ingest_time >= {{start}} AND _ingest_time < {{end}}
),
g AS (SELECT event_time, unnest(gc) AS c FROM d)
SELECT make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % {{span}}) + {{span}}) % {{span}})) AS bucket,
       c.name AS name, max(TRY_CAST(c.collectionCount AS BIGINT)) AS collection_count,
       max(TRY_CAST(c.collectionMillis AS BIGINT)) AS collection_millis
FROM g WHERE c.name IS NOT NULL GROUP BY 1, 2
