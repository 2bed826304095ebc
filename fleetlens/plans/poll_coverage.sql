-- Answers stored per planned request against the polls due since the range's first whole hour.
WITH plan AS ({{plan}}
),
a AS (
    SELECT host, sourcetype, _seq, _ingest_time,
           CASE WHEN sourcetype IN ('nifi:api:processors_history', 'nifi:api:process_groups_history')
                THEN json_extract_string(CASE WHEN json_valid(_raw) THEN _raw END, '$.statusHistory.componentDetails.Id')
           END AS component_id
    FROM telemetry
    WHERE json_valid(_raw) AND _ingest_time >= date_trunc('hour', {{start}}) AND _ingest_time < {{end}}
),
counted AS (
    SELECT plan.name, plan.url, plan.host, plan.sourcetype, plan.component_id,
           CASE WHEN plan.interval > 0
                THEN (epoch_us({{end}}) - epoch_us(date_trunc('hour', {{start}}))) // (plan.interval::BIGINT * 1000000)
           END AS due,
           count(DISTINCT a._seq) AS received, max(a._ingest_time) AS last_received
    FROM plan LEFT JOIN a ON a.host = plan.host AND a.sourcetype = plan.sourcetype
         AND a.component_id IS NOT DISTINCT FROM plan.component_id
    GROUP BY ALL
)
SELECT name, url, host, sourcetype, component_id, due, received,
       CASE WHEN due IS NOT NULL THEN greatest(due - received, 0) END AS missing, last_received
FROM counted
