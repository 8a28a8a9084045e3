-- Incidents after resolution requests: the last request per known id sets RESOLVED, time and notes.
WITH last AS (
    SELECT incident_id,
           arg_max(requested_at, (requested_at, resolution IS NOT NULL, resolution)) AS at,
           arg_max(resolution, (requested_at, resolution IS NOT NULL, resolution)) AS notes
    FROM resolutions GROUP BY incident_id
)
SELECT s.incident_id, s.severity,
       CASE WHEN l.incident_id IS NULL THEN s.status ELSE 'RESOLVED' END AS status,
       s.detected_at,
       CASE WHEN l.incident_id IS NULL THEN s.resolved_at ELSE l.at END AS resolved_at,
       s.classification, s.affected_components, s.root_cause_explanation, s.recommended_remediations,
       s.metadata,
       CASE WHEN l.incident_id IS NULL THEN s.resolution_notes ELSE COALESCE(l.notes, '') END AS resolution_notes,
       s.created_at, s.updated_at
FROM incident_store s LEFT JOIN last l USING (incident_id)
