-- Visits of each user: a pause of more than 30 minutes begins a new one.
WITH typed AS (
    SELECT user_id, event_time, event_type, event_id,
           json_type(properties_json, '$.order_amount') AS kind,
           json_extract_string(properties_json, '$.order_amount') AS txt
    FROM event_log WHERE user_id IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN event_time - LAG(event_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS fresh
    FROM typed WINDOW w AS (PARTITION BY user_id ORDER BY event_time, event_id)
), numbered AS (
    SELECT *, SUM(fresh) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS visit FROM marked
)
SELECT user_id, MIN(event_time) AS session_start, MAX(event_time) AS session_end, COUNT(*) AS event_count,
       COUNT(*) FILTER (event_type = 'PRODUCT_VIEWED') AS view_count,
       COUNT(*) FILTER (event_type = 'ORDER_PLACED') AS order_count,
       COUNT(*) FILTER (event_type = 'PAYMENT_PROCESSED') AS payment_count,
       ROUND(COALESCE(SUM(TRY_CAST(txt AS DECIMAL(20, 6))) FILTER (
           event_type = 'ORDER_PLACED' AND (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
           OR kind = 'VARCHAR' AND regexp_full_match(txt, '-?[0-9]+(\.[0-9]+)?'))), 0), 2)::DECIMAL(15, 2) AS revenue
FROM numbered GROUP BY user_id, visit
