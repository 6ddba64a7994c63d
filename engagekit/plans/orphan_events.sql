-- Per unknown user id: its events and first and last event dates.
SELECT e.userid AS user_id, CAST(count(*) AS BIGINT) AS event_rows,
       min(CAST(e.eventts AS DATE)) AS first_event_date, max(CAST(e.eventts AS DATE)) AS last_event_date
FROM telemetry_events e
WHERE e.userid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM app_users u WHERE u.id = e.userid)
GROUP BY 1
