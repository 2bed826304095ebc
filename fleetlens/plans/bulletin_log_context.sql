-- Every error bulletin with the errors in the same server's log around it, and the nearest of them.
WITH b AS (
    SELECT row_number() OVER () AS id, * FROM ({{bulletins}}
    ) WHERE level = 'ERROR' AND event_time >= date_trunc('hour', {{start}}) AND event_time < {{end}}
),
e AS (
    SELECT * FROM ({{log_events}}
    ) WHERE level = 'ERROR'
),
near AS (
    SELECT b.id, e._time, e.source, e.line, e._raw, count(*) OVER (PARTITION BY b.id) AS n,
           row_number() OVER (PARTITION BY b.id
               ORDER BY abs(epoch_us(e._time) - epoch_us(b.event_time)), e._time, e.source, e.line) AS place
    FROM b JOIN e ON e.host = b.host AND abs(epoch_us(e._time) - epoch_us(b.event_time)) <= {{reach}}
)
SELECT b._seq, b.event_time, b.host, b.cluster, b.source_name, b.message, coalesce(near.n, 0) AS log_errors,
       near._time AS log_time, near.source AS log_source, near.line AS log_line, near._raw AS log_text
FROM b LEFT JOIN near ON near.id = b.id AND near.place = 1
