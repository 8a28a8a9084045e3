-- Null rates of user, time and type among events ingested in the hour before 2026-12-28 12:00 UTC.
WITH w AS (
    SELECT COUNT(*) AS n,
           COUNT(*) FILTER (WHERE user_id IS NULL) AS u,
           COUNT(*) FILTER (WHERE event_time IS NULL) AS t,
           COUNT(*) FILTER (WHERE event_type IS NULL) AS e
    FROM event_log
    WHERE ingested_at > TIMESTAMPTZ '2026-12-28 11:00:00+00' AND ingested_at <= TIMESTAMPTZ '2026-12-28 12:00:00+00'
), r AS (
    SELECT 'user_id' AS column_name, u::DOUBLE / n::DOUBLE * 100 AS rate FROM w WHERE n > 0
    UNION ALL SELECT 'timestamp', t::DOUBLE / n::DOUBLE * 100 FROM w WHERE n > 0
    UNION ALL SELECT 'event_type', e::DOUBLE / n::DOUBLE * 100 FROM w WHERE n > 0
)
SELECT column_name, rate AS null_rate_percent,
       CASE WHEN rate > 10 THEN 'FAILED' WHEN rate > 5 THEN 'WARNING' ELSE 'PASSED' END AS status,
       10.0::DOUBLE AS threshold, rate AS actual_value
FROM r
