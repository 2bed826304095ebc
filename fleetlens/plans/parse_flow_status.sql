-- One typed row per flow-status event; counters null unless controllerStatus is an object.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
),
f AS (
    SELECT t.*, CASE WHEN json_valid(_raw) AND json_type(_raw) = 'OBJECT'
                          AND json_type(_raw, '$.controllerStatus') = 'OBJECT' THEN _raw END AS ok_raw
    FROM telemetry t WHERE sourcetype = 'nifi:api:flow_status'
)
SELECT f._seq, f._ingest_time AS event_time, f.host,
       CASE WHEN reg.host IS NOT NULL THEN reg.cluster ELSE 'standalone' END AS cluster,
       f.ok_raw IS NOT NULL AS parse_ok,
       TRY_CAST(json_extract_string(ok_raw, '$.controllerStatus.activeThreadCount') AS BIGINT),
       TRY_CAST(json_extract_string(ok_raw, '$.controllerStatus.bytesQueued') AS BIGINT),
       TRY_CAST(json_extract_string(ok_raw, '$.controllerStatus.flowFilesQueued') AS BIGINT),
       TRY_CAST(json_extract_string(ok_raw, '$.controllerStatus.runningCount') AS BIGINT),
       TRY_CAST(json_extract_string(ok_raw, '$.controllerStatus.stoppedCount') AS BIGINT),
       TRY_CAST(json_extract_string(ok_raw, '$.controllerStatus.invalidCount') AS BIGINT),
       TRY_CAST(json_extract_string(ok_raw, '$.controllerStatus.disabledCount') AS BIGINT),
       TRY_CAST(json_extract_string(ok_raw, '$.controllerStatus.activeRemotePortCount') AS BIGINT),
       TRY_CAST(json_extract_string(ok_raw, '$.controllerStatus.inactiveRemotePortCount') AS BIGINT),
       TRY_CAST(json_extract_string(ok_raw, '$.controllerStatus.upToDateCount') AS BIGINT),
       TRY_CAST(json_extract_string(ok_raw, '$.controllerStatus.locallyModifiedCount') AS BIGINT),
       TRY_CAST(json_extract_string(ok_raw, '$.controllerStatus.staleCount') AS BIGINT),
       TRY_CAST(json_extract_string(ok_raw, '$.controllerStatus.locallyModifiedAndStaleCount') AS BIGINT),
       TRY_CAST(json_extract_string(ok_raw, '$.controllerStatus.syncFailureCount') AS BIGINT)
FROM f LEFT JOIN reg ON reg.host = f.host
