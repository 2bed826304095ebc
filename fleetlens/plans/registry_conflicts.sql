-- Registry hosts that collide after trimming and lower-casing.
SELECT lower(regexp_replace(host, '^\s+|\s+$', '', 'g')) AS norm_host, count(*)::BIGINT AS rows,
       list_sort(list_distinct(list(host))) AS variants,
       list_sort(list_distinct(list(cluster) FILTER (WHERE cluster IS NOT NULL))) AS clusters
FROM instances WHERE host IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
