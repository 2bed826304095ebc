-- One value per host, component, snapshot time and metric, from the newest holding event.
WITH h AS (
    SELECT _seq, _ingest_time, host,
           json_transform(_raw, '{"statusHistory":{"componentDetails":{"Id":"VARCHAR"},
               "aggregateSnapshots":[{"timestamp":"VARCHAR","statusMetrics":"MAP(VARCHAR, VARCHAR)"}]}}').statusHistory AS sh
    FROM telemetry
    WHERE sourcetype IN ('nifi:api:processors_history', 'nifi:api:process_groups_history') AND json_valid(_raw)
),
s AS (
    SELECT _seq, _ingest_time, host, sh.componentDetails.Id AS component_id,
           generate_subscripts(sh.aggregateSnapshots, 1) AS position,
           unnest(sh.aggregateSnapshots) AS snap
    FROM h
),
m AS (
    SELECT host, component_id, _ingest_time, _seq, position,
           make_timestamp(floor(TRY_CAST(snap.timestamp AS BIGINT) / 1000.0)::BIGINT * 1000000) AS snapshot_time,
           unnest(map_entries(snap.statusMetrics)) AS e
    FROM s WHERE host IS NOT NULL AND component_id IS NOT NULL
)
SELECT host, component_id, snapshot_time, e.key AS metric, TRY_CAST(e.value AS DOUBLE) AS value
FROM m
QUALIFY row_number() OVER (PARTITION BY host, component_id, snapshot_time, e.key
                           ORDER BY _ingest_time DESC, _seq DESC, position DESC) = 1
