-- True retention per activation cohort and firm, with zero rows for idle months.
WITH users AS (
    SELECT id AS user_id, firmid AS firm_id,
           CAST(date_trunc('month', CAST(activatedat AS DATE)) AS DATE) AS cohort
    FROM app_users
    WHERE isactive AND isverified AND NOT isadmin
      AND activatedat IS NOT NULL AND CAST(activatedat AS DATE) <= DATE '2024-04-29'
), act AS (
    SELECT userid AS user_id, CAST(date_trunc('month', CAST(eventts AS DATE)) AS DATE) AS month,
           count(*) AS q
    FROM telemetry_events
    WHERE CAST(eventts AS DATE) <= DATE '2024-04-29' AND userid IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH) t(m)
), sizes AS (
    SELECT cohort, firm_id, count(*) AS n FROM users GROUP BY ALL
), spine AS (
    SELECT s.*, m.month FROM sizes s JOIN months m ON m.month >= s.cohort
), active AS (
    SELECT u.cohort, u.firm_id, a.month, count(*) AS retained, sum(a.q) AS q
    FROM users u JOIN act a ON a.user_id = u.user_id AND a.month >= u.cohort
    GROUP BY ALL
), retention AS (
    SELECT
        strftime(s.cohort, '%Y-%m-%d') AS cohort_month,
        strftime(s.month, '%Y-%m-%d') AS reporting_month,
        s.firm_id,
        CAST(date_diff('month', s.cohort, s.month) AS BIGINT) AS months_since_acquisition,
        CAST(coalesce(a.retained, 0) AS BIGINT) AS retained_users,
        CAST(s.n AS BIGINT) AS users_in_cohort,
        CAST(coalesce(a.q, 0) AS BIGINT) AS total_queries,
        CAST(((coalesce(a.retained, 0) * 200 + s.n) // (2 * s.n)) * 0.01 AS DECIMAL(16, 2)) AS retention_rate,
        md5(strftime(s.cohort, '%Y-%m-%d') || strftime(s.month, '%Y-%m-%d') || s.firm_id) AS _unique_key,
        TIMESTAMP '2024-04-29 00:00:00' AS _updated_at
    FROM spine s
    LEFT JOIN active a ON a.cohort = s.cohort AND a.firm_id IS NOT DISTINCT FROM s.firm_id AND a.month = s.month
)
SELECT * FROM retention
