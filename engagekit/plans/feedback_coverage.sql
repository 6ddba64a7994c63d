-- Feedback response rate and event-weighted mean score per firm and month.
WITH ev AS (
    SELECT u.firmid AS firm_id, strftime(e.eventts, '%Y-%m') AS activity_month,
           CAST(ROUND(e.feedbackscore) AS BIGINT) AS fb
    FROM telemetry_events e JOIN app_users u ON u.id = e.userid
    WHERE CAST(e.eventts AS DATE) <= DATE '2024-04-29' AND u.firmid IS NOT NULL
)
SELECT firm_id, activity_month, CAST(count(*) AS BIGINT) AS event_rows,
       CAST(count(fb) AS BIGINT) AS feedback_rows,
       count(fb) / count(*) AS response_rate,
       CASE WHEN count(fb) >= 10 THEN sum(fb) / count(fb) END AS mean_score,
       count(fb) >= 10 AS is_reported
FROM ev GROUP BY ALL
