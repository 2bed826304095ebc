-- Bulletins per bucket with one column per chart level, every bucket of the range present.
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
),
grid AS (
    SELECT make_timestamp(us) AS bucket
    FROM generate_series(
        epoch_us({{start}}) - (((epoch_us({{start}}) % {{span}}) + {{span}}) % {{span}}),
        epoch_us({{end}}) - 1 - (((epoch_us({{end}}) - 1) % {{span}} + {{span}}) % {{span}}),
        {{span}}) AS g(us)
),
c AS (
    SELECT make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % {{span}}) + {{span}}) % {{span}})) AS bucket,
           count(*) FILTER (WHERE level = 'ERROR') AS e,
           count(*) FILTER (WHERE level = 'WARNING') AS w,
           count(*) FILTER (WHERE level = 'INFO') AS i
    FROM b GROUP BY 1
)
SELECT grid.bucket, coalesce(c.e, 0)::BIGINT AS "ERROR", coalesce(c.w, 0)::BIGINT AS "WARNING", coalesce(c.i, 0)::BIGINT AS "INFO"
FROM grid LEFT JOIN c ON c.bucket = grid.bucket
