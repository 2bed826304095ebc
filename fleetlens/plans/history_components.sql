-- One row per component id with its smallest (name, cluster, host, sourcetype), nulls last.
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
c AS (
    SELECT sh.componentDetails.Id AS id, sh.componentDetails.Name AS name, cluster, host, sourcetype FROM h
)
SELECT id, name, cluster, host, sourcetype FROM c WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS LAST, cluster ASC NULLS LAST,
                                                  host ASC NULLS LAST, sourcetype ASC NULLS LAST) = 1
