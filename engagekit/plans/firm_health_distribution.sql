-- Firms by health and growth label per month.
WITH ev AS (
    SELECT CAST(eventts AS DATE) AS activity_date, userid AS user_id,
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
           count(*) AS q, sum(docs) AS docs, sum(fb) AS fb_sum, count(fb) AS fb_n
    FROM ev GROUP BY 1, 2
), engagement AS (
    SELECT m.month, e.firm_id,
           coalesce(a.q, 0) AS q, coalesce(a.docs, 0) AS docs, coalesce(a.fb_n, 0) AS fb_n,
           CASE WHEN coalesce(a.fb_n, 0) = 0 THEN CAST(0 AS HUGEINT)
                ELSE (2 * CAST(a.fb_sum AS HUGEINT) * CAST(1000000000000000000 AS HUGEINT) + a.fb_n)
                     // (2 * a.fb_n) END AS mean18
    FROM eligible e JOIN months m ON m.month >= e.cohort
    LEFT JOIN act a ON a.user_id = e.user_id AND a.month = m.month
), usage AS (
    SELECT firm_id, month, count(*) AS n, sum(q) AS q, sum(docs) AS docs, sum(fb_n) AS fb_n,
           sum(mean18) AS mean_sum
    FROM engagement GROUP BY ALL
), firms AS (
    SELECT id__c AS firm_id, account_name__c AS firm_name, practice_area__c AS practice_area,
           client_base__c AS client_base, client_service_region__c AS client_service_region,
           client_service_sub_region__c AS client_service_sub_region,
           market_segment__c AS market_segment, country__c AS country, state__c AS state,
           city__c AS city, zip__c AS zip_code, CAST(ROUND(firm_size__c) AS BIGINT) AS firm_size,
           CAST(arr_in_usd__c AS DECIMAL(16, 2)) AS arr_in_thousands_usd,
           CAST(date_trunc('month', created_at__c) AS DATE) AS reg
    FROM crm_firms WHERE is_active__c
), base AS (
    SELECT f.*, m.month,
           CAST(coalesce(u.n, 0) AS BIGINT) AS active_users,
           CAST(coalesce(u.q, 0) AS BIGINT) AS total_queries,
           CAST(coalesce(u.docs, 0) AS BIGINT) AS total_documents_uploaded,
           CAST(coalesce(u.fb_n, 0) AS BIGINT) AS feedbacks_submitted,
           CASE WHEN coalesce(u.n, 0) = 0 THEN CAST(0 AS HUGEINT)
                ELSE (2 * u.mean_sum + u.n) // (2 * u.n) END AS fb18,
           CASE WHEN coalesce(u.n, 0) = 0 THEN NULL
                ELSE (2 * CAST(u.q AS HUGEINT) * CAST(1000000000000000000 AS HUGEINT) + u.n)
                     // (2 * u.n) END AS qpu18
    FROM firms f JOIN months m ON m.month >= f.reg
    LEFT JOIN usage u ON u.firm_id = f.firm_id AND u.month = m.month
), prior AS (
    SELECT *,
        coalesce(lag(active_users) OVER w, 0) AS p_users,
        coalesce(lag(total_queries) OVER w, 0) AS p_q,
        coalesce(lag(total_documents_uploaded) OVER w, 0) AS p_docs,
        coalesce(lag(fb18) OVER w, 0) AS p_fb18,
        coalesce(lag(qpu18) OVER w, 0) AS p_qpu18
    FROM base WINDOW w AS (PARTITION BY firm_id ORDER BY month)
), trended AS (
    SELECT *,
        CASE WHEN active_users > p_users THEN 'upward' WHEN active_users < p_users THEN 'downward'
             WHEN active_users = p_users THEN 'flat' END AS active_users_trend,
        CASE WHEN total_queries > p_q THEN 'upward' WHEN total_queries < p_q THEN 'downward'
             WHEN total_queries = p_q THEN 'flat' END AS total_queries_trend,
        CASE WHEN total_documents_uploaded > p_docs THEN 'upward'
             WHEN total_documents_uploaded < p_docs THEN 'downward'
             WHEN total_documents_uploaded = p_docs THEN 'flat' END AS total_documents_uploaded_trend,
        CASE WHEN (fb18 + 500000) // 1000000 > (p_fb18 + 500000) // 1000000 THEN 'upward' WHEN (fb18 + 500000) // 1000000 < (p_fb18 + 500000) // 1000000 THEN 'downward'
             WHEN (fb18 + 500000) // 1000000 = (p_fb18 + 500000) // 1000000 THEN 'flat' END AS average_feedback_score_trend,
        CASE WHEN qpu18 > p_qpu18 THEN 'upward' WHEN qpu18 < p_qpu18 THEN 'downward'
             WHEN qpu18 = p_qpu18 THEN 'flat' END AS average_queries_per_user_trend
    FROM prior
), summary AS (
SELECT
    strftime(month, '%Y-%m') AS reporting_month,
    firm_id, firm_name, practice_area, client_base, client_service_region,
    client_service_sub_region, market_segment, country, state, city, zip_code, firm_size,
    arr_in_thousands_usd, active_users, total_queries, total_documents_uploaded,
    CAST(((fb18 + 5000000000000000) // 10000000000000000) * 0.01 AS DECIMAL(16, 2)) AS average_feedback_score,
    feedbacks_submitted,
    CAST(((qpu18 + 5000000000000000) // 10000000000000000) * 0.01 AS DECIMAL(16, 2)) AS average_queries_per_user,
    p_users AS prior_month_active_users,
    p_q AS prior_month_total_queries,
    p_docs AS prior_month_total_documents_uploaded,
    CAST(((p_fb18 + 5000000000000000) // 10000000000000000) * 0.01 AS DECIMAL(16, 2)) AS prior_month_average_feedback_score,
    CAST(((p_qpu18 + 5000000000000000) // 10000000000000000) * 0.01 AS DECIMAL(16, 2)) AS prior_month_average_queries_per_user,
    active_users_trend, total_queries_trend, total_documents_uploaded_trend,
    average_feedback_score_trend, average_queries_per_user_trend,
    CASE
        WHEN firm_size IS NULL OR firm_size = 0 THEN 'na'
        WHEN 5 * active_users >= 4 * firm_size AND average_queries_per_user_trend = 'upward' THEN 'healthy'
        WHEN 2 * active_users >= firm_size AND 100 * active_users <= 79 * firm_size
             AND average_queries_per_user_trend IN ('flat', 'upward') THEN 'moderate'
        WHEN 2 * active_users < firm_size
             AND average_queries_per_user_trend IN ('flat', 'upward') THEN 'at_risk'
        ELSE 'na'
    END AS firm_health,
    CASE
        WHEN active_users_trend = 'upward' AND total_queries_trend = 'upward' THEN 'growing'
        WHEN active_users_trend = 'flat' AND total_queries_trend = 'flat' THEN 'stable'
        ELSE 'declining'
    END AS firm_growth_trend,
    md5(firm_id || strftime(month, '%Y-%m')) AS _unique_key,
    TIMESTAMP '2024-04-29 00:00:00' AS _updated_at
FROM trended
)
SELECT reporting_month, firm_health, firm_growth_trend, CAST(count(*) AS BIGINT) AS firms,
       CAST(sum(active_users) AS BIGINT) AS active_users
FROM summary GROUP BY ALL
