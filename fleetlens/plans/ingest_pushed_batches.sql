-- One event per envelope of each readable pushed body, keyed by path and 0-based position.
-- A body is an array of envelopes, one envelope object per non-blank line, or one object.
WITH b AS (
  SELECT path, arrived_at, body, trim(body) AS t,
         list_filter(string_split_regex(body, '[\r\n]+'), lambda x: trim(x) <> '') AS lines
  FROM pushed_files
), envs AS (
  SELECT path, arrived_at,
         CASE
           WHEN starts_with(t, '[') THEN CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY'
                                              THEN json_extract(body::JSON, '$[*]')::VARCHAR[] END
           WHEN len(lines) > 0 AND list_bool_and(list_transform(lines, lambda x: coalesce(json_valid(x) AND json_type(x::JSON) = 'OBJECT', false)))
             THEN lines
           WHEN starts_with(t, '{') AND ends_with(t, '}') AND json_valid(body) THEN [body]
         END AS e
  FROM b
), rows AS (
  SELECT path, arrived_at, unnest(e) AS env, unnest(range(len(e))) AS position
  FROM envs WHERE e IS NOT NULL
)
SELECT path,
       position::INTEGER AS position,
       coalesce(make_timestamp((TRY_CAST(json_extract_string(env, '$.time') AS DECIMAL(24,6)) * 1000000)::BIGINT),
                arrived_at::TIMESTAMP) AS _time,
       arrived_at::TIMESTAMP AS _ingest_time,
       CASE WHEN json_extract_string(env, '$.host') IS NULL OR json_extract_string(env, '$.host') IN ('', '$decideOnStartup')
            THEN 'push' ELSE json_extract_string(env, '$.host') END AS host,
       coalesce(json_extract_string(env, '$.index'), 'nifi') AS index,
       json_extract_string(env, '$.source') AS source,
       json_extract_string(env, '$.sourcetype') AS sourcetype,
       json_extract(env, '$.event')::VARCHAR AS _raw
FROM rows
