-- Share of each event type among the events ingested in each UTC hour.
WITH c AS (
    SELECT date_trunc('hour', ingested_at AT TIME ZONE 'UTC') AS ingest_hour, event_type, COUNT(*) AS event_count
    FROM event_log GROUP BY 1, 2
)
SELECT ingest_hour, event_type, event_count,
       event_count::DOUBLE / SUM(event_count) OVER (PARTITION BY ingest_hour) AS share
FROM c
