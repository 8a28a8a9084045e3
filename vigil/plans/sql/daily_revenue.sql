-- Revenue per UTC day of placed orders; averages over all orders, rounded half away from zero.
WITH orders AS (
    SELECT (event_time AT TIME ZONE 'UTC')::DATE AS date,
           json_type(properties_json, '$.order_amount') AS kind,
           json_extract(properties_json, '$.order_amount')::VARCHAR AS raw,
           json_extract_string(properties_json, '$.order_amount') AS txt
    FROM event_log
    WHERE event_type = 'ORDER_PLACED'
), amounts AS (
    SELECT date,
           CASE
               WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN TRY_CAST(raw AS DECIMAL(20, 6))
               WHEN kind = 'VARCHAR' AND regexp_full_match(txt, '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(txt AS DECIMAL(20, 6))
           END AS amount
    FROM orders
), days AS (
    SELECT date, CAST(COALESCE(SUM(amount), 0) * 1000000 AS HUGEINT) AS micros, COUNT(*) AS n
    FROM amounts GROUP BY date
)
SELECT date,
       CAST(SIGN(micros) * ((2 * ABS(micros) + 10000) // 20000) AS DECIMAL(38, 0)) / 100 AS total_revenue,
       n AS order_count,
       CAST(SIGN(micros) * ((2 * ABS(micros) + n * 10000) // (2 * n * 10000)) AS DECIMAL(38, 0)) / 100 AS avg_order_value
FROM days
