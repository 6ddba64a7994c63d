-- Events without repeats: same key within 3 seconds of the previous row.
WITH ev AS (
    SELECT CAST(eventts AS DATE) AS activity_date, sessionid AS session_id, userid AS user_id,
           eventid AS event_id, eventname AS event_name, eventtype AS event_type,
           CAST(ROUND(numdocs) AS BIGINT) AS number_of_documents,
           CAST(ROUND(feedbackscore) AS BIGINT) AS feedback_score, eventts AS created_at,
           ingestedat
    FROM telemetry_events
), first_delivery AS (
    SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingestedat) = 1
), prev AS (
    SELECT *, lag(created_at) OVER (
        PARTITION BY user_id, event_id, event_type, event_name, number_of_documents, feedback_score
        ORDER BY created_at, session_id) AS prev_at
    FROM first_delivery
), deduped AS (
    SELECT activity_date, session_id, user_id, event_id, event_name, event_type,
           number_of_documents, feedback_score, created_at,
           TIMESTAMP '2024-04-29 00:00:00' AS _updated_at
    FROM prev
    WHERE prev_at IS NULL OR epoch_us(created_at) - epoch_us(prev_at) > 3000000
)
SELECT * FROM deduped
