-- For every written table, the tables read by the jobs that write it, at depth 2.
WITH e AS (SELECT DISTINCT src_label, src_name, rel, dst_label, dst_name FROM lineage_edges)
SELECT DISTINCT w.dst_name AS table_name, r.dst_name AS affected_table, 2 AS depth
FROM e w JOIN e r ON w.src_name = r.src_name
WHERE w.rel = 'WRITES_TO' AND w.src_label = 'Job' AND w.dst_label = 'Table'
  AND r.rel = 'READS_FROM' AND r.src_label = 'Job' AND r.dst_label = 'Table'
