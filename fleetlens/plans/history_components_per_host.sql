-- Every component on every host that reported it, with its newest name and event count.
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
)
SELECT sh.componentDetails.Id AS component_id, host, sourcetype,
       arg_max(sh.componentDetails.Name, epoch_us(_ingest_time)::HUGEINT * 100000000000000000000::HUGEINT
             + (_seq::HUGEINT + 9223372036854775808::HUGEINT)) AS name,
       min(cluster) AS cluster, count(*)::BIGINT AS events
FROM h WHERE sh.componentDetails.Id IS NOT NULL
GROUP BY 1, 2, 3
