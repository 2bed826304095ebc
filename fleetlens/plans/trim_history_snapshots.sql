-- Last snapshot (by position) of each valid history payload.
WITH h AS (
    SELECT _seq, host,
           json_transform(_raw, '{"statusHistory":{"componentDetails":{"Id":"VARCHAR"},
               "aggregateSnapshots":[{"timestamp":"VARCHAR","statusMetrics":"MAP(VARCHAR, VARCHAR)"}]}}').statusHistory AS sh
    FROM telemetry
    WHERE sourcetype IN ('nifi:api:processors_history', 'nifi:api:process_groups_history') AND json_valid(_raw)
)
SELECT _seq, host, sh.componentDetails.Id AS component_id,
       len(sh.aggregateSnapshots)::INTEGER AS snapshots_in,
       make_timestamp(floor(TRY_CAST(sh.aggregateSnapshots[-1].timestamp AS BIGINT) / 1000.0)::BIGINT * 1000000) AS last_snapshot_time,
       map_from_entries(list_transform(map_entries(sh.aggregateSnapshots[-1].statusMetrics),
                                       lambda e: {'key': e.key, 'value': TRY_CAST(e.value AS DOUBLE)})) AS last_metrics
FROM h
