-- Metrics a component type offers, described by the newest event holding each field.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
),
h AS (
    SELECT t._seq, t._ingest_time, t.host, t.sourcetype,
           CASE WHEN t.index = '_internal' THEN NULL WHEN reg.host IS NOT NULL THEN reg.cluster ELSE 'standalone' END AS cluster,
           json_transform(t._raw, '{"statusHistory":{"componentDetails":{"Id":"VARCHAR","Name":"VARCHAR"},
               "fieldDescriptors":[{"field":"VARCHAR","label":"VARCHAR","description":"VARCHAR"}],
               "aggregateSnapshots":[{"timestamp":"VARCHAR","statusMetrics":"MAP(VARCHAR, VARCHAR)"}]}}').statusHistory AS sh
    FROM telemetry t LEFT JOIN reg ON reg.host = t.host
    WHERE t.sourcetype IN ('nifi:api:processors_history', 'nifi:api:process_groups_history') AND json_valid(t._raw)
      AND t._ingest_time >= {{start}} AND t._ingest_time < {{end}}
),
d AS (
    SELECT _ingest_time, _seq, generate_subscripts(sh.fieldDescriptors, 1) AS pos, unnest(sh.fieldDescriptors) AS d
    FROM h WHERE sourcetype = {{kind}}
)
SELECT d.field AS field, d.label AS label, d.description AS description FROM d WHERE d.field IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.field ORDER BY _ingest_time DESC, _seq DESC, pos ASC) = 1
