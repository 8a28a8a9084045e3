-- The ten newest DATA_QUALITY_DEGRADATION incidents, nulls first, ties by id.
SELECT incident_id, severity, status, detected_at, classification, root_cause_explanation,
       recommended_remediations,
       CAST(row_number() OVER (ORDER BY detected_at DESC NULLS FIRST, incident_id) AS INTEGER) AS rank
FROM incident_store WHERE classification = 'DATA_QUALITY_DEGRADATION'
QUALIFY rank <= 10
