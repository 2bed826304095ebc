-- Exceptions named on the second line of application-log events, ranked within each cluster.
WITH reg AS (
    SELECT host, min(cluster) AS cluster FROM instances WHERE host IS NOT NULL GROUP BY host
),
ev AS ({{log_events}}
),
named AS (
    SELECT CASE WHEN reg.host IS NULL THEN 'standalone' ELSE reg.cluster END AS cluster,
           ev.host, ev._time, split_part(split_part(ev._raw, chr(10), 2), ':', 1) AS exception
    FROM ev LEFT JOIN reg ON reg.host = ev.host
    WHERE ev.sourcetype = 'nifi:log:app' AND ev._time >= {{start}} AND ev._time < {{end}}
)
SELECT cluster, exception,
       row_number() OVER (PARTITION BY cluster ORDER BY count(*) DESC, exception) AS rank,
       count(*) AS events, count(DISTINCT host) AS hosts, min(_time) AS first_seen, max(_time) AS last_seen
FROM named WHERE regexp_full_match(exception, '\S+')
GROUP BY cluster, exception
