-- Each row-count observation graded by its percent change from the table's first observation.
WITH obs AS (
    SELECT DISTINCT table_name, observed_at, row_count FROM count_snapshots WHERE row_count IS NOT NULL
), base AS (
    SELECT table_name, arg_min(observed_at, (observed_at, row_count)) AS b_at,
           arg_min(row_count, (observed_at, row_count)) AS b_n
    FROM obs GROUP BY table_name
), graded AS (
    SELECT o.table_name, o.observed_at, b.b_n AS baseline_count, o.row_count AS current_count,
           CASE WHEN b.b_n = 0 THEN (CASE WHEN o.row_count = 0 THEN 0.0 ELSE 'Infinity'::DOUBLE END)
                ELSE (o.row_count - b.b_n)::DOUBLE / b.b_n::DOUBLE * 100 END AS change_percent
    FROM obs o JOIN base b ON o.table_name = b.table_name AND o.observed_at > b.b_at
)
SELECT *, abs(change_percent) AS actual_value, 50.0::DOUBLE AS threshold,
       CASE WHEN abs(change_percent) > 50 THEN 'FAILED' WHEN abs(change_percent) > 25 THEN 'WARNING' ELSE 'PASSED' END AS status
FROM graded
