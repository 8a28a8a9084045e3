-- Mean and longest detection-to-resolution hours per classification of resolved incidents.
SELECT classification, COUNT(*) AS resolved_count,
       AVG((epoch_us(resolved_at) - epoch_us(detected_at)) / 3600000000.0) AS mean_hours,
       MAX((epoch_us(resolved_at) - epoch_us(detected_at)) / 3600000000.0) AS max_hours
FROM incident_store
WHERE status = 'RESOLVED' AND detected_at IS NOT NULL AND resolved_at IS NOT NULL
GROUP BY classification
