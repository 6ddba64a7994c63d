-- Monthly event-weighted mean feedback per event id and its direction against the previous month.
WITH ev AS (
    SELECT eventid AS event_id, CAST(date_trunc('month', CAST(eventts AS DATE)) AS DATE) AS month,
           CAST(ROUND(feedbackscore) AS BIGINT) AS fb
    FROM telemetry_events WHERE CAST(eventts AS DATE) <= DATE '2024-04-29'
), monthly AS (
    SELECT event_id, month, count(fb) AS n, coalesce(sum(fb), 0) AS s FROM ev GROUP BY ALL
), months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH) t(m)
), spine AS (
    SELECT f.event_id, m.month
    FROM (SELECT event_id, min(month) AS first FROM monthly GROUP BY 1) f JOIN months m ON m.month >= f.first
), j AS (
    SELECT sp.event_id, sp.month, CAST(coalesce(mo.n, 0) AS BIGINT) AS n, CAST(coalesce(mo.s, 0) AS BIGINT) AS s
    FROM spine sp LEFT JOIN monthly mo ON mo.event_id = sp.event_id AND mo.month = sp.month
), l AS (
    SELECT *, lag(n) OVER w AS pn, lag(s) OVER w AS ps FROM j WINDOW w AS (PARTITION BY event_id ORDER BY month)
)
SELECT event_id, strftime(month, '%Y-%m') AS activity_month, n AS feedback_rows,
       CASE WHEN n > 0 THEN s / n END AS mean_feedback,
       CASE WHEN pn > 0 THEN ps / pn END AS prior_mean_feedback,
       CASE WHEN n > 0 AND pn > 0 THEN
           CASE WHEN s * pn > ps * n THEN 'upward' WHEN s * pn < ps * n THEN 'downward' ELSE 'flat' END
       END AS feedback_trend
FROM l
