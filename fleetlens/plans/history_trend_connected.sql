-- The history trend on the full grid, gaps filled on the line between known neighbours.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
),
h AS (
    SELECT t._seq, t._ingest_time, t.host, t.sourcetype,
           CASE WHEN t.index = '_internal' THEN NULL WHEN reg.host IS NOT NULL THEN reg.cluster ELSE 'standalone' END AS cluster,
           json_transform(t._raw, '{"statusHistory":{"componentDetails":{"Id":"VARCHAR","Name":"VARCHAR"},
               "fieldDescriptors":[{"field":"VARCHAR","label":"VARCHAR","description":"VARCHAR"}],
               "aggregateSnapshots":[{"timestamp":"VARCHAR","statusMetrics":"MAP(VARCHAR, VARCHAR)"}]}}').statusHistory AS sh
    FROM telemetry t LEFT JOIN reg ON reg.host = t.host
    WHERE t.sourcetype IN ('nifi:api:processors_history', 'nifi:api:process_groups_history') AND json_valid(t._raw)
      AND t._ingest_time >= {{start}} AND t._ingest_time < {{end}}
),
s AS (
    SELECT sh.componentDetails.Name AS name, unnest(sh.aggregateSnapshots) AS snap FROM h WHERE sourcetype = {{kind}}
),
v AS (
    SELECT name, make_timestamp(floor(TRY_CAST(snap.timestamp AS BIGINT) / 1000.0)::BIGINT * 1000000) AS snapshot_time,
           TRY_CAST(snap.statusMetrics[{{metric}}] AS DOUBLE) AS value
    FROM s
),
trend AS (
    SELECT make_timestamp(epoch_us(snapshot_time) - (((epoch_us(snapshot_time) % {{span}}) + {{span}}) % {{span}})) AS bucket,
           name, avg(value) AS value
    FROM v WHERE value IS NOT NULL GROUP BY 1, 2
),
grid AS (
    SELECT make_timestamp(us) AS bucket
    FROM generate_series(
        epoch_us({{start}}) - (((epoch_us({{start}}) % {{span}}) + {{span}}) % {{span}}),
        epoch_us({{end}}) - 1 - (((epoch_us({{end}}) - 1) % {{span}} + {{span}}) % {{span}}),
        {{span}}) AS g(us)
),
names AS (SELECT DISTINCT name FROM trend),
g AS (
    SELECT grid.bucket, names.name, trend.value AS v, epoch_us(grid.bucket)::DOUBLE AS t,
           CASE WHEN trend.value IS NOT NULL THEN epoch_us(grid.bucket)::DOUBLE END AS tv
    FROM grid CROSS JOIN names LEFT JOIN trend ON trend.bucket = grid.bucket AND trend.name IS NOT DISTINCT FROM names.name
),
w AS (
    SELECT *,
        last_value(v IGNORE NULLS) OVER (PARTITION BY name ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv,
        last_value(tv IGNORE NULLS) OVER (PARTITION BY name ORDER BY bucket ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pt,
        first_value(v IGNORE NULLS) OVER (PARTITION BY name ORDER BY bucket ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv,
        first_value(tv IGNORE NULLS) OVER (PARTITION BY name ORDER BY bucket ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nt
    FROM g
)
SELECT bucket, name,
       CASE WHEN v IS NOT NULL THEN v
            WHEN pt IS NOT NULL AND nt IS NOT NULL THEN pv + (nv - pv) * (t - pt) / (nt - pt) END AS value,
       v IS NOT NULL AS filled
FROM w
