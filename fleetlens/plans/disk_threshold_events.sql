-- Storage volumes of diagnostics events whose usage is above the threshold.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
),
d AS (
    SELECT t._seq, t._ingest_time, t.host, t.index,
           json_transform(t._raw, '{"systemDiagnostics":{"aggregateSnapshot":{
               "contentRepositoryStorageUsage":[{"identifier":"VARCHAR","usedSpaceBytes":"VARCHAR","totalSpaceBytes":"VARCHAR"}],
               "provenanceRepositoryStorageUsage":[{"identifier":"VARCHAR","usedSpaceBytes":"VARCHAR","totalSpaceBytes":"VARCHAR"}],
               "flowFileRepositoryStorageUsage":{"identifier":"VARCHAR","usedSpaceBytes":"VARCHAR","totalSpaceBytes":"VARCHAR"}}}}'
           ).systemDiagnostics.aggregateSnapshot AS s
    FROM telemetry t
    WHERE t.sourcetype = 'nifi:api:system_diagnostics' AND json_valid(t._raw)
      AND _ingest_time >= {{start}} AND _ingest_time < {{end}}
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
),
u AS (
    SELECT *, TRY_CAST(vol.usedSpaceBytes AS BIGINT) AS used_b, TRY_CAST(vol.totalSpaceBytes AS BIGINT) AS total_b
    FROM v
)
SELECT u._seq, u._ingest_time AS event_time, u.host,
       CASE WHEN u.index = '_internal' THEN NULL WHEN reg.host IS NOT NULL THEN reg.cluster ELSE 'standalone' END AS cluster,
       u.repository, u.position::INTEGER AS position, u.vol.identifier AS identifier,
       used_b::DOUBLE * 100.0 / total_b::DOUBLE AS used_pct
FROM u LEFT JOIN reg ON reg.host = u.host
WHERE used_b IS NOT NULL AND total_b IS NOT NULL AND total_b <> 0
  AND used_b::DOUBLE * 100.0 / total_b::DOUBLE > {{percent}}
