-- Cohorts from 2026-12-29 minus 30 days: users seen again on day +1, within 7 and within 30 days.
WITH ev AS (
    SELECT user_id, event_type, (event_time AT TIME ZONE 'UTC')::DATE AS d FROM event_log
), cohorts AS (
    SELECT DISTINCT d AS cohort_date FROM ev
    WHERE event_type = 'USER_CREATED' AND d >= DATE '2026-12-29' - INTERVAL 30 DAY
), members AS (
    SELECT DISTINCT d AS cohort_date, user_id FROM ev
    WHERE event_type = 'USER_CREATED' AND user_id IS NOT NULL AND d >= DATE '2026-12-29' - INTERVAL 30 DAY
)
SELECT c.cohort_date,
       COUNT(m.user_id) AS user_count,
       COUNT(m.user_id) FILTER (WHERE EXISTS (SELECT 1 FROM ev a WHERE a.user_id = m.user_id AND a.d = m.cohort_date + 1)) AS day_1_active,
       COUNT(m.user_id) FILTER (WHERE EXISTS (SELECT 1 FROM ev a WHERE a.user_id = m.user_id AND a.d BETWEEN m.cohort_date + 1 AND m.cohort_date + 7)) AS day_7_active,
       COUNT(m.user_id) FILTER (WHERE EXISTS (SELECT 1 FROM ev a WHERE a.user_id = m.user_id AND a.d BETWEEN m.cohort_date + 1 AND m.cohort_date + 30)) AS day_30_active
FROM cohorts c LEFT JOIN members m USING (cohort_date)
GROUP BY c.cohort_date
