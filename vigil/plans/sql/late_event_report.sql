-- Per UTC event day: events, events stored over an hour late, largest lateness, last ingestion.
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS event_date,
       COUNT(*) AS event_count,
       COUNT(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_time) > 3600000000) AS late_count,
       MAX(floor((epoch_us(ingested_at) - epoch_us(event_time)) / 1000000.0))::BIGINT AS max_lateness_seconds,
       MAX(ingested_at) AS last_ingested_at
FROM event_log GROUP BY 1
