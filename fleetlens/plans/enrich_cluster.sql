-- Every telemetry row with the cluster of its host.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
)
SELECT t._time, t._ingest_time, t._seq, t.index, t.host, t.source, t.sourcetype, t._raw,
       CASE WHEN t.index = '_internal' OR t.sourcetype = 'nifi:api:controller_cluster' THEN NULL
            WHEN reg.host IS NOT NULL THEN reg.cluster
            ELSE 'standalone' END AS cluster
FROM telemetry t LEFT JOIN reg ON reg.host = t.host
