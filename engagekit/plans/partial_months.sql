-- Months from the first event month to the reporting month, flagged when incomplete.
WITH ev AS (
    SELECT CAST(eventts AS DATE) AS d FROM telemetry_events WHERE CAST(eventts AS DATE) <= DATE '2024-04-29'
), bounds AS (
    SELECT CAST(date_trunc('month', min(d)) AS DATE) AS first_m, max(d) AS newest FROM ev
), months AS (
    SELECT CAST(m AS DATE) AS m
    FROM bounds, generate_series(CAST(bounds.first_m AS TIMESTAMP), TIMESTAMP '2024-04-01', INTERVAL 1 MONTH) t(m)
), counts AS (
    SELECT CAST(date_trunc('month', d) AS DATE) AS m, count(*) AS n FROM ev GROUP BY 1
)
SELECT strftime(months.m, '%Y-%m') AS activity_month, CAST(coalesce(counts.n, 0) AS BIGINT) AS event_rows,
       bounds.newest AS newest_event_date, last_day(months.m) AS month_end,
       last_day(months.m) > DATE '2024-04-29' OR last_day(months.m) > bounds.newest AS is_partial
FROM months CROSS JOIN bounds LEFT JOIN counts ON counts.m = months.m
