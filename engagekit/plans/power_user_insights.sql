-- Power-user penetration per active firm and month, ranked within its segment.
WITH ev AS (
    SELECT CAST(eventts AS DATE) AS activity_date, userid AS user_id, eventtype AS event_type,
           CAST(ROUND(feedbackscore) AS BIGINT) AS fb
    FROM telemetry_events
    WHERE CAST(eventts AS DATE) <= DATE '2024-04-29' AND userid IS NOT NULL
), eligible AS (
    SELECT id AS user_id, firmid AS firm_id,
           CAST(date_trunc('month', CAST(activatedat AS DATE)) AS DATE) AS cohort
    FROM app_users
    WHERE isactive AND isverified AND NOT isadmin
      AND activatedat IS NOT NULL AND CAST(activatedat AS DATE) <= DATE '2024-04-29'
), months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH) t(m)
), act AS (
    SELECT user_id, CAST(date_trunc('month', activity_date) AS DATE) AS month,
           count(*) AS q, max(activity_date) AS last_d, count(DISTINCT event_type) AS types,
           count(fb) AS fb_n
    FROM ev GROUP BY 1, 2
), engagement AS (
    SELECT m.month, e.firm_id, coalesce(a.q, 0) AS q, coalesce(a.types, 0) AS types,
           coalesce(a.fb_n, 0) AS fb_n,
           CASE WHEN a.last_d IS NULL THEN 999
                ELSE date_diff('day', a.last_d, least(last_day(m.month), DATE '2024-04-29')) END AS rec
    FROM eligible e JOIN months m ON m.month >= e.cohort
    LEFT JOIN act a ON a.user_id = e.user_id AND a.month = m.month
), usage AS (
    SELECT firm_id, month, count(*) AS unique_users,
           count(*) FILTER (WHERE q >= 100 AND types = 3 AND fb_n > 20 AND rec <= 5) AS power_users
    FROM engagement GROUP BY ALL
), firms AS (
    SELECT id__c AS firm_id, account_name__c AS firm_name, practice_area__c AS practice_area,
           client_base__c AS client_base, client_service_region__c AS client_service_region,
           client_service_sub_region__c AS client_service_sub_region,
           market_segment__c AS market_segment, country__c AS country,
           CAST(ROUND(firm_size__c) AS BIGINT) AS firm_size,
           CAST(date_trunc('month', created_at__c) AS DATE) AS reg
    FROM crm_firms WHERE is_active__c
), rows_ AS (
    SELECT strftime(m.month, '%Y-%m') AS activity_month, f.firm_id, f.firm_name, f.practice_area,
           f.client_base, f.client_service_region, f.client_service_sub_region, f.market_segment,
           f.country, f.firm_size,
           CASE WHEN f.firm_size < 100 THEN '0-99'
                WHEN f.firm_size BETWEEN 100 AND 499 THEN '100-499'
                WHEN f.firm_size BETWEEN 500 AND 999 THEN '500-999'
                ELSE '1000+' END AS firm_size_category,
           CAST(coalesce(u.unique_users, 0) AS BIGINT) AS unique_users,
           CAST(coalesce(u.power_users, 0) AS BIGINT) AS power_users,
           CASE WHEN f.firm_size IS NULL OR f.firm_size = 0 THEN 0.0
                ELSE coalesce(u.power_users, 0) / f.firm_size END AS power_users_ratio
    FROM firms f JOIN months m ON m.month >= f.reg
    LEFT JOIN usage u ON u.firm_id = f.firm_id AND u.month = m.month
), ranked AS (
    SELECT *,
        CAST(rank() OVER (PARTITION BY activity_month, firm_size_category, practice_area,
                                       client_base, market_segment
                          ORDER BY power_users_ratio DESC) AS BIGINT) AS power_user_rank,
        CASE WHEN practice_area IS NULL OR client_base IS NULL OR market_segment IS NULL THEN NULL
             ELSE quantile_cont(power_users_ratio, 0.9) OVER (
                 PARTITION BY activity_month, firm_size_category, practice_area, client_base,
                              market_segment) END AS p90_threshold
    FROM rows_
)
SELECT
    activity_month, firm_id, firm_name, practice_area, client_base, client_service_region,
    client_service_sub_region, market_segment, country, firm_size, firm_size_category,
    unique_users, power_users, CAST(power_users_ratio AS DOUBLE) AS power_users_ratio,
    power_user_rank,
    CASE WHEN power_users_ratio >= p90_threshold THEN 'Top 10% Power Users'
         ELSE 'Not a Power User' END AS power_user_category,
    CASE WHEN power_users_ratio >= 0.8 THEN '80%+ Power Users'
         WHEN power_users_ratio BETWEEN 0.5 AND 0.79 THEN '50% - 79% Power Users'
         WHEN power_users_ratio < 0.5 THEN '0% - 49% Power Users' END AS power_user_ratio_category,
    CAST(p90_threshold AS DOUBLE) AS p90_threshold,
    TIMESTAMP '2024-04-29 00:00:00' AS _updated_at
FROM ranked
