-- Power users by active days, breadth and the segment's p90 of user queries.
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
), days AS (
    SELECT userid AS user_id, strftime(CAST(eventts AS DATE), '%Y-%m') AS activity_month,
           count(DISTINCT CAST(eventts AS DATE)) AS active_days
    FROM telemetry_events
    WHERE CAST(eventts AS DATE) <= DATE '2024-04-29' AND userid IS NOT NULL
    GROUP BY ALL
), pop AS (
    SELECT e.activity_month, e.user_id, e.firm_id, e.total_queries, e.unique_query_types,
           CASE WHEN f.firm_size < 100 THEN '0-99'
                WHEN f.firm_size BETWEEN 100 AND 499 THEN '100-499'
                WHEN f.firm_size BETWEEN 500 AND 999 THEN '500-999'
                ELSE '1000+' END AS cat,
           f.practice_area, f.client_base, f.market_segment
    FROM engagement e JOIN firms f ON f.firm_id = e.firm_id
    WHERE f.practice_area IS NOT NULL AND f.client_base IS NOT NULL AND f.market_segment IS NOT NULL
), p AS (
    SELECT *, quantile_cont(total_queries, 0.9) OVER (
        PARTITION BY activity_month, cat, practice_area, client_base, market_segment) AS segment_p90
    FROM pop
)
SELECT p.activity_month, p.user_id, p.firm_id, p.total_queries,
       CAST(coalesce(d.active_days, 0) AS BIGINT) AS active_days, p.unique_query_types,
       CAST(p.segment_p90 AS DOUBLE) AS segment_p90,
       coalesce(d.active_days, 0) >= 5 AND p.unique_query_types >= 2 AND p.total_queries >= p.segment_p90
           AS is_power_user
FROM p LEFT JOIN days d ON d.user_id = p.user_id AND d.activity_month = p.activity_month
