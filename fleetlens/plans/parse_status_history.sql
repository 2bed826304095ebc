-- One row per snapshot and metric of every valid history event.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
),
h AS (
    SELECT t._seq, t._ingest_time, t.host, t.index, t.sourcetype,
           json_transform(t._raw, '{"statusHistory":{"componentDetails":{"Id":"VARCHAR","Name":"VARCHAR"},
               "aggregateSnapshots":[{"timestamp":"VARCHAR","statusMetrics":"MAP(VARCHAR, VARCHAR)"}]}}').statusHistory AS sh
    FROM telemetry t
    WHERE t.sourcetype IN ('nifi:api:processors_history', 'nifi:api:process_groups_history') AND json_valid(t._raw)
),
s AS (
    SELECT _seq, _ingest_time, host, index, sourcetype, sh.componentDetails.Id AS component_id,
           sh.componentDetails.Name AS component_name,
           generate_subscripts(sh.aggregateSnapshots, 1) - 1 AS position,
           unnest(sh.aggregateSnapshots) AS snap
    FROM h
),
m AS (
    SELECT *, unnest(map_entries(snap.statusMetrics)) AS e FROM s
)
SELECT m._seq, m.position::INTEGER AS position, m.e.key AS metric, m._ingest_time AS event_time, m.host,
       CASE WHEN m.index = '_internal' THEN NULL WHEN reg.host IS NOT NULL THEN reg.cluster ELSE 'standalone' END AS cluster,
       m.sourcetype, m.component_id, m.component_name,
       make_timestamp(floor(TRY_CAST(m.snap.timestamp AS BIGINT) / 1000.0)::BIGINT * 1000000) AS snapshot_time,
       TRY_CAST(m.e.value AS DOUBLE) AS value
FROM m LEFT JOIN reg ON reg.host = m.host
