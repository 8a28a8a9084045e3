-- For every classification, its ten newest incidents, nulls first, ties by id.
SELECT incident_id, severity, status, detected_at, classification, root_cause_explanation,
       recommended_remediations,
       CAST(row_number() OVER (PARTITION BY classification ORDER BY detected_at DESC NULLS FIRST, incident_id) AS INTEGER) AS rank
FROM incident_store WHERE classification IS NOT NULL
QUALIFY rank <= 10
