-- Longest run of consecutive active days per user and month.
WITH ud AS (
    SELECT userid AS user_id, CAST(eventts AS DATE) AS d, count(*) AS n
    FROM telemetry_events
    WHERE CAST(eventts AS DATE) <= DATE '2024-04-29' AND userid IS NOT NULL
    GROUP BY ALL
), runs AS (
    SELECT user_id, strftime(d, '%Y-%m') AS activity_month,
           d - CAST(row_number() OVER (PARTITION BY user_id, strftime(d, '%Y-%m') ORDER BY d) AS INTEGER) AS island
    FROM ud
), lens AS (
    SELECT user_id, activity_month, island, count(*) AS len FROM runs GROUP BY ALL
)
SELECT user_id, activity_month, CAST(max(len) AS BIGINT) AS longest_streak,
       CAST(sum(len) AS BIGINT) AS active_days
FROM lens GROUP BY ALL
