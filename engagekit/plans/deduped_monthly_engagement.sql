-- Monthly user engagement over deduplicated events.
WITH ev AS (
    SELECT CAST(eventts AS DATE) AS activity_date, sessionid AS session_id, userid AS user_id,
           eventid AS event_id, eventname AS event_name, eventtype AS event_type,
           CAST(ROUND(numdocs) AS BIGINT) AS number_of_documents,
           CAST(ROUND(feedbackscore) AS BIGINT) AS feedback_score, eventts AS created_at,
           ingestedat
    FROM telemetry_events
), first_delivery AS (
    SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingestedat) = 1
), prev AS (
    SELECT *, lag(created_at) OVER (
        PARTITION BY user_id, event_id, event_type, event_name, number_of_documents, feedback_score
        ORDER BY created_at, session_id) AS prev_at
    FROM first_delivery
), deduped AS (
    SELECT activity_date, session_id, user_id, event_id, event_name, event_type,
           number_of_documents, feedback_score, created_at,
           TIMESTAMP '2024-04-29 00:00:00' AS _updated_at
    FROM prev
    WHERE prev_at IS NULL OR epoch_us(created_at) - epoch_us(prev_at) > 3000000
), deduped_raw AS (
    SELECT created_at AS eventts, user_id AS userid, event_type AS eventtype,
           CAST(number_of_documents AS DOUBLE) AS numdocs, CAST(feedback_score AS DOUBLE) AS feedbackscore
    FROM deduped
), ev2 AS (
    SELECT CAST(eventts AS DATE) AS activity_date, userid AS user_id, eventtype AS event_type,
           CAST(ROUND(numdocs) AS BIGINT) AS docs, CAST(ROUND(feedbackscore) AS BIGINT) AS fb
    FROM deduped_raw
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
    FROM ev2 GROUP BY 1, 2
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
)
SELECT activity_month, user_id, firm_id, total_queries, last_active_date, unique_query_types,
       total_documents_uploaded,
       CAST(CASE WHEN feedbacks_submitted = 0 THEN 0
                 ELSE ((abs(fb_sum) * 200 + feedbacks_submitted) // (2 * feedbacks_submitted))
                      * sign(fb_sum) * 0.01 END AS DECIMAL(16, 2)) AS average_feedback_score,
       feedbacks_submitted, days_since_last_active, engagement_level,
       md5(user_id || activity_month) AS _unique_key, TIMESTAMP '2024-04-29 00:00:00' AS _updated_at
FROM engagement
