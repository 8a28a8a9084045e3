-- Open and investigating incidents per classification and severity, with the oldest detection.
SELECT classification, severity, COUNT(*) AS open_count, MIN(detected_at) AS oldest_detected_at
FROM incident_store WHERE status IN ('OPEN', 'INVESTIGATING')
GROUP BY classification, severity
