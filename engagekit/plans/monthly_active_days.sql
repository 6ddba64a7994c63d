-- Distinct active days and event rows per user and month.
WITH ud AS (
    SELECT userid AS user_id, CAST(eventts AS DATE) AS d, count(*) AS n
    FROM telemetry_events
    WHERE CAST(eventts AS DATE) <= DATE '2024-04-29' AND userid IS NOT NULL
    GROUP BY ALL
)
SELECT user_id, strftime(d, '%Y-%m') AS activity_month, CAST(count(*) AS BIGINT) AS active_days,
       CAST(sum(n) AS BIGINT) AS event_rows
FROM ud GROUP BY ALL
