-- Unexpected schema versions (null included) ingested in the hour before 2026-12-28 12:00 UTC.
SELECT schema_version AS unexpected_schema_version, COUNT(*) AS occurrence_count,
       'WARNING' AS status, NULL::DOUBLE AS threshold, NULL::DOUBLE AS actual_value
FROM event_log
WHERE ingested_at > TIMESTAMPTZ '2026-12-28 11:00:00+00' AND ingested_at <= TIMESTAMPTZ '2026-12-28 12:00:00+00'
  AND schema_version IS DISTINCT FROM '1.0'
GROUP BY schema_version
