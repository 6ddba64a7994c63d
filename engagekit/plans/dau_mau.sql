-- Daily active users beside the active users of the same calendar month.
WITH ud AS (
    SELECT userid AS user_id, CAST(eventts AS DATE) AS d, count(*) AS n
    FROM telemetry_events
    WHERE CAST(eventts AS DATE) <= DATE '2024-04-29' AND userid IS NOT NULL
    GROUP BY ALL
), dau AS (
    SELECT d, count(*) AS dau FROM ud GROUP BY d
), mau AS (
    SELECT date_trunc('month', d) AS m, count(DISTINCT user_id) AS mau FROM ud GROUP BY 1
)
SELECT dau.d AS activity_date, CAST(dau AS BIGINT) AS dau, CAST(mau AS BIGINT) AS mau,
       dau / mau AS stickiness
FROM dau JOIN mau ON mau.m = date_trunc('month', dau.d)
