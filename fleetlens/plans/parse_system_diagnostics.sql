-- One row per storage volume of each valid diagnostics event.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
),
d AS (
    SELECT t._seq, t._ingest_time, t.host, t.index,
           json_transform(t._raw, '{"systemDiagnostics":{"aggregateSnapshot":{
               "contentRepositoryStorageUsage":[{"identifier":"VARCHAR","utilization":"VARCHAR","usedSpace":"VARCHAR","freeSpace":"VARCHAR","usedSpaceBytes":"VARCHAR","freeSpaceBytes":"VARCHAR","totalSpaceBytes":"VARCHAR"}],
               "provenanceRepositoryStorageUsage":[{"identifier":"VARCHAR","utilization":"VARCHAR","usedSpace":"VARCHAR","freeSpace":"VARCHAR","usedSpaceBytes":"VARCHAR","freeSpaceBytes":"VARCHAR","totalSpaceBytes":"VARCHAR"}],
               "flowFileRepositoryStorageUsage":{"identifier":"VARCHAR","utilization":"VARCHAR","usedSpace":"VARCHAR","freeSpace":"VARCHAR","usedSpaceBytes":"VARCHAR","freeSpaceBytes":"VARCHAR","totalSpaceBytes":"VARCHAR"}}}}'
           ).systemDiagnostics.aggregateSnapshot AS s
    FROM telemetry t
    WHERE t.sourcetype = 'nifi:api:system_diagnostics' AND json_valid(t._raw)
),
v AS (
    SELECT _seq, _ingest_time, host, index, 'content' AS repository,
           generate_subscripts(s.contentRepositoryStorageUsage, 1) - 1 AS position,
           unnest(s.contentRepositoryStorageUsage) AS vol
    FROM d
    UNION ALL
    SELECT _seq, _ingest_time, host, index, 'provenance',
           generate_subscripts(s.provenanceRepositoryStorageUsage, 1) - 1,
           unnest(s.provenanceRepositoryStorageUsage)
    FROM d
    UNION ALL
    SELECT _seq, _ingest_time, host, index, 'flowfile', 0, s.flowFileRepositoryStorageUsage
    FROM d WHERE s.flowFileRepositoryStorageUsage IS NOT NULL
)
SELECT v._seq, v._ingest_time AS event_time, v.host,
       CASE WHEN v.index = '_internal' THEN NULL WHEN reg.host IS NOT NULL THEN reg.cluster ELSE 'standalone' END AS cluster,
       v.repository, v.position::INTEGER AS position, vol.identifier, vol.utilization,
       TRY_CAST(nullif(regexp_extract(vol.utilization, '^\s*([0-9]+(?:\.[0-9]+)?)\s*%', 1), '') AS DOUBLE) AS utilization_pct,
       vol.usedSpace AS used_space, vol.freeSpace AS free_space,
       TRY_CAST(vol.usedSpaceBytes AS BIGINT) AS used_bytes,
       TRY_CAST(vol.freeSpaceBytes AS BIGINT) AS free_bytes,
       TRY_CAST(vol.totalSpaceBytes AS BIGINT) AS total_bytes
FROM v LEFT JOIN reg ON reg.host = v.host
