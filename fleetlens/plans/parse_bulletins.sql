-- Typed bulletin rows of every bulletin event whose payload is a JSON object.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
),
b AS (
    SELECT * FROM telemetry
    WHERE sourcetype = 'nifi:reporting:bulletin'
      AND CASE WHEN json_valid(_raw) THEN json_type(_raw) = 'OBJECT' ELSE false END
)
SELECT b._seq, b._ingest_time AS event_time, b.host,
       CASE WHEN b.index = '_internal' THEN NULL WHEN reg.host IS NOT NULL THEN reg.cluster ELSE 'standalone' END AS cluster,
       json_extract_string(CASE WHEN json_valid(b._raw) THEN b._raw END, '$.bulletinLevel') AS level,
       json_extract_string(CASE WHEN json_valid(b._raw) THEN b._raw END, '$.bulletinCategory') AS category,
       json_extract_string(CASE WHEN json_valid(b._raw) THEN b._raw END, '$.bulletinSourceName') AS source_name,
       json_extract_string(CASE WHEN json_valid(b._raw) THEN b._raw END, '$.bulletinSourceId') AS source_id,
       json_extract_string(CASE WHEN json_valid(b._raw) THEN b._raw END, '$.bulletinMessage') AS message
FROM b LEFT JOIN reg ON reg.host = b.host
