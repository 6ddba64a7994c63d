-- Base events: one row per raw row, renamed and typed.
SELECT
    CAST(eventts AS DATE) AS activity_date,
    sessionid AS session_id,
    userid AS user_id,
    eventid AS event_id,
    eventname AS event_name,
    eventtype AS event_type,
    CAST(ROUND(numdocs) AS BIGINT) AS number_of_documents,
    CAST(ROUND(feedbackscore) AS BIGINT) AS feedback_score,
    eventts AS created_at,
    TIMESTAMP '2024-04-29 00:00:00' AS _updated_at
FROM telemetry_events
