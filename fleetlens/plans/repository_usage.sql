-- Per registered host: used/free and utilisation of its newest valid diagnostics in range.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
),
d AS (
    SELECT host,
           epoch_us(_ingest_time)::HUGEINT * 100000000000000000000::HUGEINT
             + (_seq::HUGEINT + 9223372036854775808::HUGEINT) AS k,
           json_transform(_raw, '{"systemDiagnostics":{"aggregateSnapshot":{
               "contentRepositoryStorageUsage":[{"utilization":"VARCHAR","usedSpace":"VARCHAR","freeSpace":"VARCHAR"}],
               "provenanceRepositoryStorageUsage":[{"utilization":"VARCHAR","usedSpace":"VARCHAR","freeSpace":"VARCHAR"}],
               "flowFileRepositoryStorageUsage":{"utilization":"VARCHAR","usedSpace":"VARCHAR","freeSpace":"VARCHAR"}}}}'
           ).systemDiagnostics.aggregateSnapshot AS s
    FROM telemetry
    WHERE sourcetype = 'nifi:api:system_diagnostics' AND json_valid(_raw)
      AND _ingest_time >= {{start}} AND _ingest_time < {{end}}
),
newest AS (
    SELECT host, arg_max(s, k) AS s FROM d GROUP BY host
),
f AS (
    SELECT host,
           s.contentRepositoryStorageUsage[-1] AS c,
           s.flowFileRepositoryStorageUsage AS fl,
           s.provenanceRepositoryStorageUsage[-1] AS p
    FROM newest
)
SELECT reg.host, reg.cluster,
       f.c.usedSpace || ' / ' || f.c.freeSpace AS content_used_free, f.c.utilization AS content_pct,
       f.fl.usedSpace || ' / ' || f.fl.freeSpace AS flow_used_free, f.fl.utilization AS flow_pct,
       f.p.usedSpace || ' / ' || f.p.freeSpace AS provenance_used_free, f.p.utilization AS provenance_pct
FROM reg LEFT JOIN f ON f.host = reg.host
