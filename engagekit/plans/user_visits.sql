-- Each user's events in visits; more than 30 minutes without an event end a visit.
WITH deduped AS (
{dedupe_events}
), ev AS (
    SELECT *, lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at, session_id) AS prev_at
    FROM deduped WHERE user_id IS NOT NULL AND activity_date <= DATE '2024-04-29'
), numbered AS (
    SELECT *, sum(CASE WHEN prev_at IS NULL OR created_at - prev_at > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY user_id ORDER BY created_at, session_id ROWS UNBOUNDED PRECEDING) AS visit
    FROM ev
), visits AS (
    SELECT user_id, visit, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS events,
           count(DISTINCT event_id) AS event_kinds, CAST(coalesce(sum(number_of_documents), 0) AS BIGINT) AS documents,
           first(event_id ORDER BY created_at, session_id) AS first_event_id,
           last(event_id ORDER BY created_at, session_id) AS last_event_id
    FROM numbered GROUP BY 1, 2
)
SELECT user_id, started_at, ended_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
       events, event_kinds, documents, first_event_id, last_event_id,
       (epoch_us(started_at) - epoch_us(lag(ended_at) OVER (PARTITION BY user_id ORDER BY started_at))) / 1e6 AS idle_seconds
FROM visits
