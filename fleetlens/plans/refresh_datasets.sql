-- Rows of the five parsed datasets per minute, host and level.
WITH reg AS (SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host),
rows AS (
    SELECT 'Flow_Status' AS dataset, event_time, host, cluster, NULL AS level FROM ({{flow_status}})
    UNION ALL
    SELECT 'System_Diagnostics', event_time, host, cluster, NULL FROM ({{system_diagnostics}})
    UNION ALL
    SELECT 'Status_History', event_time, host, cluster, NULL FROM ({{status_history}})
    UNION ALL
    SELECT 'Reporting_Bulletin', event_time, host, cluster, level FROM ({{bulletins}})
    UNION ALL
    SELECT 'Logs', l._time, l.host, CASE WHEN reg.host IS NULL THEN 'standalone' ELSE reg.cluster END, l.level
    FROM ({{log_events}}) l LEFT JOIN reg ON reg.host = l.host
)
SELECT dataset, date_trunc('minute', event_time) AS minute, host, cluster, level, count(*) AS rows
FROM rows GROUP BY ALL
