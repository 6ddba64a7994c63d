-- Quarantined staged events with the first reason that applies.
WITH ev AS (
    SELECT sessionid AS session_id, userid AS user_id, eventtype AS event_type,
           CAST(eventts AS DATE) AS activity_date, eventts AS created_at, ingestedat,
           row_number() OVER (PARTITION BY sessionid ORDER BY ingestedat) AS rn
    FROM telemetry_events
), r AS (
    SELECT session_id, created_at, ingestedat,
        CASE
            WHEN user_id IS NULL THEN 'null_user'
            WHEN user_id NOT IN (SELECT id FROM app_users WHERE id IS NOT NULL) THEN 'unknown_user'
            WHEN event_type IS NULL OR event_type NOT IN ('assistant', 'vault', 'workflow') THEN 'bad_event_type'
            WHEN activity_date > DATE '2024-04-29' THEN 'future_event'
            WHEN rn > 1 THEN 'repeat_session'
        END AS reason
    FROM ev
)
SELECT session_id, reason, created_at, ingestedat FROM r WHERE reason IS NOT NULL
