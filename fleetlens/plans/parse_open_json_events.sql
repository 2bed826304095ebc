-- Open-JSON events (reporting task, site-to-site, controller cluster) with their payload as JSON, null when invalid.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
)
SELECT t._seq, t._ingest_time AS event_time, t.host,
       CASE WHEN t.index = '_internal' OR t.sourcetype = 'nifi:api:controller_cluster' THEN NULL
            WHEN reg.host IS NOT NULL THEN reg.cluster
            ELSE 'standalone' END AS cluster,
       t.sourcetype,
       coalesce(json_valid(t._raw), false) AS parse_ok,
       CASE WHEN json_valid(t._raw) THEN t._raw END AS payload
FROM telemetry t LEFT JOIN reg ON reg.host = t.host
WHERE t.sourcetype IN ('nifi:reporting:task', 'nifi:api:site_to_site', 'nifi:api:controller_cluster')
