-- The trailing-hour drift check at every whole hour from 2026-10-01 01:00 to 2026-12-29 00:00 UTC.
WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMPTZ '2026-10-01 01:00:00+00', TIMESTAMPTZ '2026-12-29 00:00:00+00', INTERVAL 1 HOUR)) AS t
)
SELECT h.t AS evaluated_at, e.schema_version AS unexpected_schema_version, COUNT(*) AS occurrence_count,
       'WARNING' AS status, NULL::DOUBLE AS threshold, NULL::DOUBLE AS actual_value
FROM hours h JOIN event_log e ON e.ingested_at > h.t - INTERVAL 1 HOUR AND e.ingested_at <= h.t
WHERE e.schema_version IS DISTINCT FROM '1.0'
GROUP BY h.t, e.schema_version
