-- The trailing-hour null-rate check at every whole hour from 2026-10-01 01:00 to 2026-12-29 00:00 UTC.
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2026-10-01 01:00:00+00', TIMESTAMPTZ '2026-12-29 00:00:00+00', INTERVAL 1 HOUR)) AS t
), w AS (
    SELECT h.t, COUNT(*) AS n,
           COUNT(*) FILTER (WHERE e.user_id IS NULL) AS u,
           COUNT(*) FILTER (WHERE e.event_time IS NULL) AS tt,
           COUNT(*) FILTER (WHERE e.event_type IS NULL) AS ty
    FROM hours h JOIN event_log e ON e.ingested_at > h.t - INTERVAL 1 HOUR AND e.ingested_at <= h.t
    GROUP BY h.t
), r AS (
    SELECT t, 'user_id' AS column_name, u::DOUBLE / n * 100 AS rate FROM w
    UNION ALL SELECT t, 'event_time', tt::DOUBLE / n * 100 FROM w
    UNION ALL SELECT t, 'event_type', ty::DOUBLE / n * 100 FROM w
)
SELECT t AS evaluated_at, column_name, rate AS null_rate_percent,
       CASE WHEN rate > 10 THEN 'FAILED' WHEN rate > 5 THEN 'WARNING' ELSE 'PASSED' END AS status,
       10.0::DOUBLE AS threshold, rate AS actual_value
FROM r
