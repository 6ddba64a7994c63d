-- Vault and workflow adoption per activation cohort.
WITH users AS (
    SELECT id AS user_id, CAST(date_trunc('month', CAST(activatedat AS DATE)) AS DATE) AS cohort
    FROM app_users
    WHERE isactive AND isverified AND NOT isadmin
      AND activatedat IS NOT NULL AND CAST(activatedat AS DATE) <= DATE '2024-04-29'
), firsts AS (
    SELECT u.user_id, e.eventtype AS area,
           min(date_diff('month', u.cohort, CAST(date_trunc('month', CAST(e.eventts AS DATE)) AS DATE))) AS months
    FROM users u JOIN telemetry_events e ON e.userid = u.user_id
    WHERE CAST(e.eventts AS DATE) <= DATE '2024-04-29' AND e.eventtype IN ('vault', 'workflow')
      AND CAST(date_trunc('month', CAST(e.eventts AS DATE)) AS DATE) >= u.cohort
    GROUP BY ALL
), per_user AS (
    SELECT u.user_id, u.cohort,
           min(f.months) FILTER (WHERE f.area = 'vault') AS vault,
           min(f.months) FILTER (WHERE f.area = 'workflow') AS workflow
    FROM users u LEFT JOIN firsts f ON f.user_id = u.user_id
    GROUP BY ALL
)
SELECT strftime(cohort, '%Y-%m-%d') AS cohort_month, CAST(count(*) AS BIGINT) AS users_in_cohort,
       CAST(count(vault) AS BIGINT) AS vault_adopters, CAST(avg(vault) AS DOUBLE) AS avg_months_to_vault,
       CAST(count(workflow) AS BIGINT) AS workflow_adopters,
       CAST(avg(workflow) AS DOUBLE) AS avg_months_to_workflow
FROM per_user GROUP BY 1
