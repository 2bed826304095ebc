-- One event per log record of every landed log file.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
),
files AS (
    SELECT path, modified_at,
           nullif(regexp_extract(path, '([^/]+)/[^/]*$', 1), '') AS host,
           CASE WHEN starts_with(regexp_extract(path, '([^/]*)$', 1), 'nifi-app') THEN 'nifi:log:app'
                WHEN starts_with(regexp_extract(path, '([^/]*)$', 1), 'nifi-bootstrap') THEN 'nifi:log:bootstrap'
                WHEN starts_with(regexp_extract(path, '([^/]*)$', 1), 'nifi-user') THEN 'nifi:log:user' END AS sourcetype,
           list_filter(regexp_split_to_array(content, '[\r\n]+'), lambda x: x <> '') AS lines
    FROM log_files
),
ls AS (
    SELECT path, modified_at, host, sourcetype, unnest(lines) AS text, generate_subscripts(lines, 1) AS pos FROM files
),
marked AS (
    SELECT *, sum(CASE WHEN pos = 1 OR sourcetype IS DISTINCT FROM 'nifi:log:app'
                            OR regexp_matches(text, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}') THEN 1 ELSE 0 END)
                  OVER (PARTITION BY path ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rec
    FROM ls
),
recs AS (
    SELECT path AS source, min(pos)::BIGINT AS line, any_value(host) AS host, any_value(sourcetype) AS sourcetype,
           any_value(modified_at) AS modified_at, string_agg(text, chr(10) ORDER BY pos) AS _raw
    FROM marked GROUP BY path, rec
),
ev AS (
    SELECT recs.source, recs.line, recs.host, recs.sourcetype,
           coalesce(timezone('UTC', try_strptime(regexp_extract(_raw, '^(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3})', 1), '%Y-%m-%d %H:%M:%S,%g')),
                    recs.modified_at) AS _time,
           recs.modified_at AS _ingest_time,
           nullif(regexp_extract(_raw, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3}[ \t]+([A-Za-z0-9_]+)', 1), '') AS level,
           recs._raw,
           CASE WHEN reg.host IS NOT NULL THEN reg.cluster ELSE 'standalone' END AS cluster
    FROM recs LEFT JOIN reg ON reg.host = recs.host
)
SELECT source, line, host, sourcetype, _time, _ingest_time, level, _raw FROM ev
