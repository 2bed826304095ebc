-- Average of one metric per snapshot-time bucket and component name.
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
s AS (
    SELECT sh.componentDetails.Name AS name, unnest(sh.aggregateSnapshots) AS snap FROM h WHERE sourcetype = {{kind}}
),
v AS (
    SELECT name, make_timestamp(floor(TRY_CAST(snap.timestamp AS BIGINT) / 1000.0)::BIGINT * 1000000) AS snapshot_time,
           TRY_CAST(snap.statusMetrics[{{metric}}] AS DOUBLE) AS value
    FROM s
),
trend AS (
    SELECT make_timestamp(epoch_us(snapshot_time) - (((epoch_us(snapshot_time) % {{span}}) + {{span}}) % {{span}})) AS bucket,
           name, avg(value) AS value
    FROM v WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT bucket, name, value FROM trend
