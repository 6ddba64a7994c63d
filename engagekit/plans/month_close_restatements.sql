-- Firm figures at month close and now.  Version 0 counts events delivered before their month ended, version 1
-- those delivered before the next month ended, version 2 all.  At close, a month (version 0) is compared with the
-- one before as it stood then (version 1).  Means are integers scaled by 10^18, so comparisons are exact.
WITH ev AS (
    SELECT userid AS user_id, CAST(date_trunc('month', eventts) AS DATE) AS month, ingestedat,
           CAST(ROUND(numdocs) AS BIGINT) AS docs, CAST(ROUND(feedbackscore) AS BIGINT) AS fb
    FROM telemetry_events
    WHERE CAST(eventts AS DATE) <= DATE '2024-04-29' AND userid IS NOT NULL
), versions(v) AS (VALUES (0), (1), (2)),
eligible AS (
    SELECT id AS user_id, firmid AS firm_id,
           CAST(date_trunc('month', CAST(activatedat AS DATE)) AS DATE) AS cohort
    FROM app_users
    WHERE isactive AND isverified AND NOT isadmin
      AND activatedat IS NOT NULL AND CAST(activatedat AS DATE) <= DATE '2024-04-29'
), months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH) t(m)
), act AS (
    SELECT v, user_id, month, count(*) AS q, sum(docs) AS docs, sum(fb) AS fb_sum, count(fb) AS fb_n
    FROM ev JOIN versions ON v = 2 OR ingestedat < month + to_months(v + 1)
    GROUP BY ALL
), usage AS (
    SELECT v, e.firm_id, m.month, count(*) AS n, sum(coalesce(a.q, 0)) AS q, sum(coalesce(a.docs, 0)) AS docs,
           sum(coalesce(a.fb_n, 0)) AS fb_n
    FROM eligible e JOIN months m ON m.month >= e.cohort CROSS JOIN versions
    LEFT JOIN act a USING (v, user_id, month)
    GROUP BY v, e.firm_id, m.month
), firm_months AS (
    SELECT versions.v, f.id__c AS firm_id, CAST(ROUND(f.firm_size__c) AS BIGINT) AS size, m.month,
           coalesce(u.n, 0) AS users, coalesce(u.q, 0) AS q, coalesce(u.docs, 0) AS docs, coalesce(u.fb_n, 0) AS fb_n,
           CASE WHEN u.n > 0 THEN (2 * CAST(u.q AS HUGEINT) * CAST(1000000000000000000 AS HUGEINT) + u.n) // (2 * u.n) END AS qpu
    FROM crm_firms f JOIN months m ON m.month >= CAST(date_trunc('month', f.created_at__c) AS DATE) CROSS JOIN versions
    LEFT JOIN usage u ON u.v = versions.v AND u.month = m.month AND u.firm_id = f.id__c
    WHERE f.is_active__c
), sides(side, this, before) AS (VALUES ('close', 0, 1), ('now', 2, 2)),
trends AS (
    SELECT side, c.*, coalesce(p.users, 0) AS p_users, coalesce(p.q, 0) AS p_q, coalesce(p.qpu, 0) AS p_qpu
    FROM sides JOIN firm_months c ON c.v = this
    LEFT JOIN firm_months p ON p.v = before AND p.firm_id = c.firm_id AND p.month = c.month - to_months(1)
), labelled AS (
    SELECT side, firm_id, month, q, docs, fb_n,
           CASE WHEN coalesce(size, 0) = 0 THEN 'na'
                WHEN 5 * users >= 4 * size AND qpu > p_qpu THEN 'healthy'
                WHEN 2 * users >= size AND 100 * users <= 79 * size AND qpu >= p_qpu THEN 'moderate'
                WHEN 2 * users < size AND qpu >= p_qpu THEN 'at_risk'
                ELSE 'na' END AS health,
           CASE WHEN users > p_users AND q > p_q THEN 'growing'
                WHEN users = p_users AND q = p_q THEN 'stable' ELSE 'declining' END AS growth
    FROM trends
)
SELECT strftime(c.month, '%Y-%m') AS reporting_month, firm_id,
       CAST(c.q AS BIGINT) AS total_queries_at_close, CAST(n.q AS BIGINT) AS total_queries_now,
       CAST(c.docs AS BIGINT) AS total_documents_uploaded_at_close, CAST(n.docs AS BIGINT) AS total_documents_uploaded_now,
       CAST(c.fb_n AS BIGINT) AS feedbacks_submitted_at_close, CAST(n.fb_n AS BIGINT) AS feedbacks_submitted_now,
       c.health AS firm_health_at_close, n.health AS firm_health_now,
       c.growth AS firm_growth_trend_at_close, n.growth AS firm_growth_trend_now,
       (c.q, c.docs, c.fb_n, c.health, c.growth) IS DISTINCT FROM (n.q, n.docs, n.fb_n, n.health, n.growth) AS is_restated
FROM labelled c JOIN labelled n USING (firm_id, month)
WHERE c.side = 'close' AND n.side = 'now' AND month < DATE '2024-04-01'
