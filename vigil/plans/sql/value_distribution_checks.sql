-- Greatest distance between each ingestion day's amounts and those of the seven days before.
WITH raw AS (
    SELECT CASE event_type WHEN 'ORDER_PLACED' THEN 'order_amount' ELSE 'payment_amount' END AS column_name,
           (ingested_at AT TIME ZONE 'UTC')::DATE AS day, properties_json
    FROM event_log WHERE event_type IN ('ORDER_PLACED', 'PAYMENT_PROCESSED')
), found AS (
    SELECT column_name, day,
           json_type(properties_json, '$.' || column_name) AS kind,
           json_extract(properties_json, '$.' || column_name)::VARCHAR AS raw,
           json_extract_string(properties_json, '$.' || column_name) AS txt
    FROM raw
), vals AS (
    SELECT * FROM (
        SELECT column_name, day,
               CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(raw AS DECIMAL(20, 6))
                    WHEN kind = 'VARCHAR' AND regexp_full_match(txt, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(txt AS DECIMAL(20, 6))
               END AS v
        FROM found)
    WHERE v IS NOT NULL
), checks AS (
    SELECT DISTINCT column_name, day FROM vals
), sides AS (
    SELECT c.column_name, c.day, x.v, (x.day = c.day)::INT AS own, (x.day < c.day)::INT AS earlier
    FROM checks c JOIN vals x ON x.column_name = c.column_name AND x.day BETWEEN c.day - 7 AND c.day
), running AS (
    SELECT column_name, day,
           SUM(own) OVER upto AS a, SUM(earlier) OVER upto AS b, SUM(own) OVER every AS n, SUM(earlier) OVER every AS m
    FROM sides
    WINDOW upto AS (PARTITION BY column_name, day ORDER BY v RANGE UNBOUNDED PRECEDING),
           every AS (PARTITION BY column_name, day)
), gaps AS (
    SELECT column_name, day, n, m, MAX(ABS(a * m - b * n)) AS gap
    FROM running WHERE n > 0 AND m > 0 GROUP BY ALL
)
SELECT day AS check_date, column_name, n::BIGINT AS value_count, m::BIGINT AS baseline_count,
       gap::DOUBLE * 100 / (n * m)::DOUBLE AS actual_value, 50.0::DOUBLE AS threshold,
       CASE WHEN gap * 100 > n * m * 50 THEN 'FAILED' WHEN gap * 100 > n * m * 25 THEN 'WARNING' ELSE 'PASSED' END AS status
FROM gaps
