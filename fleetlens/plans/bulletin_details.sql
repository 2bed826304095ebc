-- The bulletins themselves.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
),
b AS (
    SELECT t._seq, t._ingest_time AS event_time, t.host, t.source,
           CASE WHEN t.index = '_internal' THEN NULL WHEN reg.host IS NOT NULL THEN reg.cluster ELSE 'standalone' END AS cluster,
           json_extract_string(CASE WHEN json_valid(t._raw) THEN t._raw END, '$.bulletinLevel') AS level,
           json_extract_string(CASE WHEN json_valid(t._raw) THEN t._raw END, '$.bulletinCategory') AS category,
           json_extract_string(CASE WHEN json_valid(t._raw) THEN t._raw END, '$.bulletinSourceName') AS source_name,
           json_extract_string(CASE WHEN json_valid(t._raw) THEN t._raw END, '$.bulletinMessage') AS message
    FROM telemetry t LEFT JOIN reg ON reg.host = t.host
    WHERE t.sourcetype = 'nifi:reporting:bulletin'
      AND CASE WHEN json_valid(t._raw) THEN json_type(t._raw) = 'OBJECT' ELSE false END
      AND t._ingest_time >= {{start}} AND t._ingest_time < {{end}}
)
SELECT _seq, event_time, cluster, host, level, category, source_name, message
FROM b WHERE cluster IS NOT NULL AND host IS NOT NULL AND category IS NOT NULL AND level IS NOT NULL AND source_name IS NOT NULL
