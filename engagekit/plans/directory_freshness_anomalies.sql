-- Longest update gaps of the user directory and CRM accounts, as for event delivery.
(WITH arrivals AS (
    SELECT modifiedat AS t FROM app_users WHERE modifiedat IS NOT NULL AND modifiedat <= TIMESTAMP '2024-04-30 00:00:00'
), params AS (SELECT TIMESTAMP '2024-04-30 00:00:00' AS end_ts),
days AS (
    SELECT CAST(x AS DATE) AS d
    FROM generate_series(TIMESTAMP '2024-02-28', TIMESTAMP '2024-04-29', INTERVAL 1 DAY) t(x)
), arr_gaps AS (
    SELECT CAST(t AS DATE) AS d, epoch_us(t) - epoch_us(lag(t) OVER (ORDER BY t)) AS gap
    FROM arrivals
), day_gap AS (
    SELECT d, max(gap) AS g FROM arr_gaps GROUP BY d
), ends AS (
    SELECT days.d,
           (SELECT max(epoch_us(t)) FROM arrivals WHERE t < CAST(days.d + 1 AS TIMESTAMP)) AS last_u
    FROM days
), metric AS (
    SELECT e.d, greatest(dg.g, epoch_us(CAST(e.d + 1 AS TIMESTAMP)) - e.last_u) / 1000000.0 AS gap_seconds
    FROM ends e LEFT JOIN day_gap dg ON dg.d = e.d
), train AS (
    SELECT count(gap_seconds) AS n, avg(gap_seconds) AS m, stddev_samp(gap_seconds) AS s
    FROM metric WHERE d <= DATE '2024-04-27'
)
SELECT 'app_users' AS table_name, m.d AS bucket_date, CAST(m.gap_seconds AS DOUBLE) AS gap_seconds,
       CASE WHEN t.n >= 2 THEN t.m END AS training_mean,
       CASE WHEN t.n >= 2 THEN t.s END AS training_stddev,
       coalesce(t.n >= 2 AND m.gap_seconds > t.m + 4 * t.s, false) AS is_anomaly,
       CASE WHEN t.n < 2 THEN 'insufficient_history'
            WHEN coalesce(m.gap_seconds > t.m + 4 * t.s, false) THEN 'warn' ELSE 'pass' END AS status
FROM metric m, train t WHERE m.d >= DATE '2024-04-28')
UNION ALL
(WITH arrivals AS (
    SELECT last_modified_date__c AS t FROM crm_firms WHERE last_modified_date__c IS NOT NULL AND last_modified_date__c <= TIMESTAMP '2024-04-30 00:00:00'
), params AS (SELECT TIMESTAMP '2024-04-30 00:00:00' AS end_ts),
days AS (
    SELECT CAST(x AS DATE) AS d
    FROM generate_series(TIMESTAMP '2024-02-28', TIMESTAMP '2024-04-29', INTERVAL 1 DAY) t(x)
), arr_gaps AS (
    SELECT CAST(t AS DATE) AS d, epoch_us(t) - epoch_us(lag(t) OVER (ORDER BY t)) AS gap
    FROM arrivals
), day_gap AS (
    SELECT d, max(gap) AS g FROM arr_gaps GROUP BY d
), ends AS (
    SELECT days.d,
           (SELECT max(epoch_us(t)) FROM arrivals WHERE t < CAST(days.d + 1 AS TIMESTAMP)) AS last_u
    FROM days
), metric AS (
    SELECT e.d, greatest(dg.g, epoch_us(CAST(e.d + 1 AS TIMESTAMP)) - e.last_u) / 1000000.0 AS gap_seconds
    FROM ends e LEFT JOIN day_gap dg ON dg.d = e.d
), train AS (
    SELECT count(gap_seconds) AS n, avg(gap_seconds) AS m, stddev_samp(gap_seconds) AS s
    FROM metric WHERE d <= DATE '2024-04-27'
)
SELECT 'crm_firms' AS table_name, m.d AS bucket_date, CAST(m.gap_seconds AS DOUBLE) AS gap_seconds,
       CASE WHEN t.n >= 2 THEN t.m END AS training_mean,
       CASE WHEN t.n >= 2 THEN t.s END AS training_stddev,
       coalesce(t.n >= 2 AND m.gap_seconds > t.m + 4 * t.s, false) AS is_anomaly,
       CASE WHEN t.n < 2 THEN 'insufficient_history'
            WHEN coalesce(m.gap_seconds > t.m + 4 * t.s, false) THEN 'warn' ELSE 'pass' END AS status
FROM metric m, train t WHERE m.d >= DATE '2024-04-28')
