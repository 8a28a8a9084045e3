-- Per provider: cleaned classification labels joined to stored incidents, and exact agreement.
WITH texts AS (
    SELECT provider, incident_id, call_kind,
           COALESCE(
               CASE WHEN json_type(response_json, '$.choices[0].message.content') = 'VARCHAR'
                    THEN json_extract_string(response_json, '$.choices[0].message.content') END,
               CASE WHEN json_type(response_json, '$.content[0].text') = 'VARCHAR'
                    THEN json_extract_string(response_json, '$.content[0].text') END) AS reply_text
    FROM model_replies
), labels AS (
    SELECT provider, incident_id,
           upper(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
               regexp_replace(reply_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
               '^[''"]', ''), '[''"]$', ''), '^Category:[\x00-\x20]*', ''),
               '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS label
    FROM texts
    WHERE call_kind = 'classification' AND reply_text IS NOT NULL
      AND NOT regexp_full_match(reply_text, '[\x00-\x20]*')
)
SELECT l.provider, COUNT(*) AS label_count,
       COUNT(*) FILTER (WHERE l.label = s.classification) AS agree_count,
       (COUNT(*) FILTER (WHERE l.label = s.classification))::DOUBLE / COUNT(*) AS agreement_rate
FROM labels l JOIN incident_store s USING (incident_id)
GROUP BY l.provider
