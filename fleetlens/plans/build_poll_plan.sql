-- One REST request per switched endpoint and per distinct watched component id of each input.
WITH base AS (
    SELECT name, host, auth_type, coalesce(interval, 60)::INTEGER AS interval,
           regexp_replace(api_url, '/+$', '') AS b,
           endpoint_flow_status, endpoint_system_diagnostics, endpoint_site_to_site,
           endpoint_processors_history, endpoint_process_groups_history
    FROM poll_inputs
),
ids AS (
    SELECT name, 'flow/processors/' || id || '/status/history' AS path, 'nifi:api:processors_history' AS sourcetype, id
    FROM (SELECT DISTINCT name, regexp_replace(unnest(regexp_split_to_array(coalesce(endpoint_processors_history, ''), '[,\r\n]')), '^\s+|\s+$', '', 'g') AS id FROM base)
    WHERE id <> ''
    UNION ALL
    SELECT name, 'flow/process-groups/' || id || '/status/history', 'nifi:api:process_groups_history', id
    FROM (SELECT DISTINCT name, regexp_replace(unnest(regexp_split_to_array(coalesce(endpoint_process_groups_history, ''), '[,\r\n]')), '^\s+|\s+$', '', 'g') AS id FROM base)
    WHERE id <> ''
),
reqs AS (
    SELECT name, 'flow/status' AS path, 'nifi:api:flow_status' AS sourcetype, NULL::VARCHAR AS id FROM base WHERE endpoint_flow_status
    UNION ALL SELECT name, 'system-diagnostics', 'nifi:api:system_diagnostics', NULL FROM base WHERE endpoint_system_diagnostics
    UNION ALL SELECT name, 'site-to-site', 'nifi:api:site_to_site', NULL FROM base WHERE endpoint_site_to_site
    UNION ALL SELECT * FROM ids
)
SELECT base.name, base.b || '/' || reqs.path AS url, base.host, reqs.sourcetype, reqs.id AS component_id,
       base.auth_type, base.interval
FROM reqs JOIN base ON base.name = reqs.name
