-- Registered hosts Up when their last flow-status ingest is within the timeout of the newest ingest.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
),
seen AS (
    SELECT host, max(_ingest_time) AS last_seen FROM telemetry
    WHERE sourcetype = 'nifi:api:flow_status' AND host IS NOT NULL GROUP BY host
),
clock AS (SELECT max(_ingest_time) AS as_of FROM telemetry)
SELECT reg.host, reg.cluster, seen.last_seen,
       CASE WHEN seen.last_seen >= clock.as_of - to_microseconds({{timeout}}) THEN 'Up' ELSE 'Down' END AS status
FROM reg LEFT JOIN seen ON seen.host = reg.host, clock
