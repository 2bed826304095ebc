-- Every history event with its UTF-8 size and whether it exceeds the cap.
SELECT _seq, host, sourcetype, octet_length(encode(_raw))::BIGINT AS bytes,
       octet_length(encode(_raw)) > {{limit}} AS oversize
FROM telemetry
WHERE sourcetype IN ('nifi:api:processors_history', 'nifi:api:process_groups_history')
