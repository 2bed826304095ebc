-- Registered hosts with no server telemetry in the range, and when each was last heard.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
),
seen AS (
    SELECT host, max(_ingest_time) AS last_seen,
           count(*) FILTER (WHERE _ingest_time >= {{start}}) AS recent
    FROM telemetry WHERE index <> '_internal' AND _ingest_time < {{end}}
    GROUP BY host
)
SELECT reg.host, reg.cluster, seen.last_seen
FROM reg LEFT JOIN seen ON seen.host = reg.host
WHERE coalesce(seen.recent, 0) = 0
