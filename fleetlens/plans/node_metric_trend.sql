-- Average of one flow-status counter per bucket for the node with most flow-status events.
WITH node AS (
    SELECT host FROM telemetry WHERE sourcetype = 'nifi:api:flow_status' AND host IS NOT NULL
    GROUP BY host ORDER BY count(*) DESC, host ASC LIMIT 1
),
v AS (
    SELECT _ingest_time AS event_time,
           TRY_CAST(CASE WHEN json_valid(_raw) AND json_type(_raw) = 'OBJECT'
                          AND json_type(_raw, '$.controllerStatus') = 'OBJECT'
                    THEN json_extract_string(_raw, '$.controllerStatus.' || {{metric}}) END AS DOUBLE) AS value
    FROM telemetry
    WHERE sourcetype = 'nifi:api:flow_status' AND host = (SELECT host FROM node)
      AND _ingest_time >= {{start}} AND _ingest_time < {{end}}
)
SELECT make_timestamp(epoch_us(event_time) - (((epoch_us(event_time) % {{span}}) + {{span}}) % {{span}})) AS bucket,
       avg(value) / {{scale}} AS value
FROM v WHERE value IS NOT NULL GROUP BY 1
