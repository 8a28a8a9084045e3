-- For each job and table it writes, the sorted distinct jobs that read the table.
WITH e AS (SELECT DISTINCT src_label, src_name, rel, dst_label, dst_name FROM lineage_edges),
w AS (SELECT src_name AS job, dst_name AS tbl FROM e WHERE rel = 'WRITES_TO' AND src_label = 'Job' AND dst_label = 'Table'),
r AS (SELECT src_name AS job, dst_name AS tbl FROM e WHERE rel = 'READS_FROM' AND src_label = 'Job' AND dst_label = 'Table')
SELECT w.job AS job_name, w.tbl AS table_name,
       COALESCE(list_sort(list_distinct(list(r.job) FILTER (WHERE r.job IS NOT NULL))), []) AS dependent_jobs
FROM w LEFT JOIN r ON r.tbl = w.tbl
GROUP BY w.job, w.tbl
