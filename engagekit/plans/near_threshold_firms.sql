-- Firms below their segment's p90 by at most 0.05.
WITH ev AS (
    SELECT CAST(eventts AS DATE) AS activity_date, userid AS user_id, eventtype AS event_type,
           CAST(ROUND(numdocs) AS BIGINT) AS docs, CAST(ROUND(feedbackscore) AS BIGINT) AS fb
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
           sum(docs) AS docs, sum(fb) AS fb_sum, count(fb) AS fb_n
    FROM ev GROUP BY 1, 2
), eng0 AS (
    SELECT m.month, strftime(m.month, '%Y-%m') AS activity_month, e.user_id, e.firm_id,
           CAST(coalesce(a.q, 0) AS BIGINT) AS total_queries,
           coalesce(a.last_d, DATE '9999-12-31') AS last_active_date,
           CAST(coalesce(a.types, 0) AS BIGINT) AS unique_query_types,
           CAST(coalesce(a.docs, 0) AS BIGINT) AS total_documents_uploaded,
           CAST(coalesce(a.fb_sum, 0) AS BIGINT) AS fb_sum,
           CAST(coalesce(a.fb_n, 0) AS BIGINT) AS feedbacks_submitted,
           CAST(CASE WHEN a.last_d IS NULL THEN 999
                     ELSE date_diff('day', a.last_d, least(last_day(m.month), DATE '2024-04-29')) END
                AS BIGINT) AS days_since_last_active
    FROM eligible e JOIN months m ON m.month >= e.cohort
    LEFT JOIN act a ON a.user_id = e.user_id AND a.month = m.month
), engagement AS (
    SELECT *,
        CASE
            WHEN total_queries >= 100 AND days_since_last_active <= 5 AND unique_query_types = 3 THEN 'high'
            WHEN total_queries BETWEEN 50 AND 99 AND days_since_last_active BETWEEN 6 AND 15
                 AND unique_query_types >= 2 THEN 'medium'
            WHEN total_queries <= 49 AND days_since_last_active > 15 AND unique_query_types >= 1 THEN 'low'
            WHEN total_queries = 0 THEN 'zero'
            ELSE 'na'
        END AS engagement_level
    FROM eng0
), firms AS (
    SELECT id__c AS firm_id, account_name__c AS firm_name, practice_area__c AS practice_area,
           client_base__c AS client_base, client_service_region__c AS client_service_region,
           client_service_sub_region__c AS client_service_sub_region,
           market_segment__c AS market_segment, country__c AS country,
           CAST(ROUND(firm_size__c) AS BIGINT) AS firm_size,
           CAST(date_trunc('month', created_at__c) AS DATE) AS reg
    FROM crm_firms WHERE is_active__c
), firm_months AS (
    SELECT f.*, m.month FROM firms f JOIN months m ON m.month >= f.reg
), usage AS (
    SELECT firm_id, month, count(*) AS unique_users,
           count(*) FILTER (WHERE total_queries >= 100 AND unique_query_types = 3
                            AND feedbacks_submitted > 20 AND days_since_last_active <= 5) AS power_users
    FROM engagement GROUP BY ALL
), rows_ AS (
    SELECT strftime(f.month, '%Y-%m') AS activity_month, f.firm_id, f.firm_name, f.practice_area,
           f.client_base, f.client_service_region, f.client_service_sub_region, f.market_segment,
           f.country, f.firm_size AS firm_size
           , CAST(coalesce(u.unique_users, 0) AS BIGINT) AS unique_users,
           CAST(coalesce(u.power_users, 0) AS BIGINT) AS power_users
    FROM firm_months f 
    LEFT JOIN usage u ON u.firm_id = f.firm_id AND u.month = f.month
), rated AS (
    SELECT *,
           CASE WHEN firm_size < 100 THEN '0-99'
                WHEN firm_size BETWEEN 100 AND 499 THEN '100-499'
                WHEN firm_size BETWEEN 500 AND 999 THEN '500-999'
                ELSE '1000+' END AS firm_size_category,
           CAST(CASE WHEN firm_size IS NULL OR firm_size = 0 THEN 0.0
                     ELSE power_users / firm_size END AS DOUBLE) AS power_users_ratio
    FROM rows_
), ranked AS (
    SELECT *,
        CAST(rank() OVER (PARTITION BY activity_month, firm_size_category, practice_area,
                                       client_base, market_segment
                          ORDER BY power_users_ratio DESC) AS BIGINT) AS power_user_rank,
        CASE WHEN practice_area IS NULL OR client_base IS NULL OR market_segment IS NULL THEN NULL
             ELSE quantile_cont(power_users_ratio, 0.9) OVER (
                 PARTITION BY activity_month, firm_size_category, practice_area, client_base,
                              market_segment) END AS p90_threshold
    FROM rated
), insights AS (
    SELECT
        activity_month, firm_id, firm_name, practice_area, client_base, client_service_region,
        client_service_sub_region, market_segment, country, CAST(firm_size AS BIGINT) AS firm_size,
        firm_size_category, unique_users, power_users, power_users_ratio, power_user_rank,
        CASE WHEN power_users_ratio >= p90_threshold THEN 'Top 10% Power Users'
             ELSE 'Not a Power User' END AS power_user_category,
        CASE WHEN power_users_ratio >= 0.8 THEN '80%+ Power Users'
             WHEN power_users_ratio BETWEEN 0.5 AND 0.79 THEN '50% - 79% Power Users'
             WHEN power_users_ratio < 0.5 THEN '0% - 49% Power Users' END AS power_user_ratio_category,
        CAST(p90_threshold AS DOUBLE) AS p90_threshold,
        TIMESTAMP '2024-04-29 00:00:00' AS _updated_at
    FROM ranked
)
SELECT activity_month, firm_id, power_users_ratio, p90_threshold, p90_threshold - power_users_ratio AS gap
FROM insights
WHERE p90_threshold IS NOT NULL AND power_users_ratio < p90_threshold
  AND p90_threshold - power_users_ratio <= 0.05
