-- The cohort model as defined: cohort size is counted inside each reporting month.
WITH users AS (
    SELECT id AS user_id, firmid AS firm_id,
           CAST(date_trunc('month', CAST(activatedat AS DATE)) AS DATE) AS cohort
    FROM app_users
    WHERE isactive AND isverified AND NOT isadmin AND activatedat IS NOT NULL
), act AS (
    SELECT userid AS user_id, CAST(date_trunc('month', CAST(eventts AS DATE)) AS DATE) AS month,
           count(*) AS q
    FROM telemetry_events
    WHERE CAST(eventts AS DATE) <= DATE '2024-04-29' AND userid IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT u.user_id, u.firm_id, u.cohort, a.month, a.q
    FROM users u LEFT JOIN act a ON a.user_id = u.user_id AND a.month >= u.cohort
), g AS (
    SELECT cohort, month, firm_id, count(DISTINCT user_id) AS uic,
           count(DISTINCT CASE WHEN month IS NOT NULL THEN user_id END) AS ret,
           coalesce(sum(q), 0) AS tq
    FROM paired GROUP BY ALL
)
SELECT
    strftime(cohort, '%Y-%m-%d') AS cohort_month,
    strftime(month, '%Y-%m-%d') AS reporting_month,
    firm_id,
    CAST(date_diff('month', cohort, month) AS BIGINT) AS months_since_acquisition,
    CAST(ret AS BIGINT) AS retained_users,
    CAST(uic AS BIGINT) AS users_in_cohort,
    CAST(tq AS BIGINT) AS total_queries,
    CAST(CASE WHEN uic = 0 THEN 0 ELSE ((ret * 200 + uic) // (2 * uic)) * 0.01 END
         AS DECIMAL(16, 2)) AS retention_rate,
    md5(strftime(cohort, '%Y-%m-%d') || strftime(month, '%Y-%m-%d') || firm_id) AS _unique_key,
    TIMESTAMP '2024-04-29 00:00:00' AS _updated_at
FROM g
