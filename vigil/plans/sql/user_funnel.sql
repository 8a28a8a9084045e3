-- Signup, order and payment events per UTC day and orders per 100 signups.
WITH days AS (
    SELECT (event_time AT TIME ZONE 'UTC')::DATE AS date,
           COUNT(*) FILTER (WHERE event_type = 'USER_CREATED') AS users_created,
           COUNT(*) FILTER (WHERE event_type = 'ORDER_PLACED') AS orders_placed,
           COUNT(*) FILTER (WHERE event_type = 'PAYMENT_PROCESSED') AS payments_processed
    FROM event_log GROUP BY 1
)
SELECT date, users_created, orders_placed, payments_processed,
       CASE WHEN users_created = 0 THEN 0
            ELSE CAST((2 * orders_placed * 10000 + users_created) // (2 * users_created) AS DECIMAL(38, 0)) / 100
       END AS conversion_rate
FROM days
