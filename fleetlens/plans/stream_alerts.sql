-- Outages of registered servers, and the times during which a volume's readings were above the threshold.
WITH outages AS ({{outages}}),
readings AS (
    SELECT host, repository, identifier, event_time, max(used_pct) > {{percent}} AS above
    FROM ({{readings}}) GROUP BY host, repository, identifier, event_time
),
changes AS (
    SELECT *, lag(above) OVER volume AS before,
           min(event_time) FILTER (WHERE NOT above) OVER (
               PARTITION BY host, repository, identifier ORDER BY event_time
               ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS cleared_at
    FROM readings WINDOW volume AS (PARTITION BY host, repository, identifier ORDER BY event_time)
)
SELECT 'down' AS kind, host, NULL AS repository, NULL AS identifier, down_from AS raised_at, up_at AS cleared_at FROM outages
UNION ALL
SELECT 'disk', host, repository, identifier, event_time, cleared_at FROM changes WHERE above AND before IS NOT TRUE
