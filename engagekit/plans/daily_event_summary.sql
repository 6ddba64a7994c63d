-- Gap-free daily usage per event identity from its launch day to the reporting date.
WITH ev AS (
    SELECT CAST(eventts AS DATE) AS d, userid AS u, eventid, eventtype, eventname,
           CAST(ROUND(numdocs) AS BIGINT) AS docs, CAST(ROUND(feedbackscore) AS BIGINT) AS fb
    FROM telemetry_events WHERE CAST(eventts AS DATE) <= DATE '2024-04-29'
), daily AS (
    SELECT eventid, eventtype, eventname, d, count(DISTINCT u) AS uu, count(u) AS tu,
           count(*) AS tq, sum(docs) AS docs, sum(fb) AS fb_sum, count(fb) AS fb_n
    FROM ev GROUP BY ALL
), launch AS (
    SELECT eventid, eventtype, eventname, min(d) AS launch FROM daily GROUP BY ALL
), days AS (
    SELECT CAST(x AS DATE) AS d
    FROM generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2024-04-29', INTERVAL 1 DAY) t(x)
), spine AS (
    SELECT l.*, days.d FROM launch l JOIN days ON days.d >= l.launch
)
SELECT
    s.d AS activity_date,
    s.eventtype AS event_type,
    s.eventid AS event_id,
    s.eventname AS event_name,
    CAST(coalesce(a.uu, 0) AS BIGINT) AS unique_users,
    CAST(coalesce(a.tu, 0) AS BIGINT) AS total_users,
    CAST(coalesce(a.tq, 0) AS BIGINT) AS total_queries,
    CAST(coalesce(a.docs, 0) AS BIGINT) AS total_documents_uploaded,
    CAST(CASE WHEN coalesce(a.fb_n, 0) = 0 THEN 0
              ELSE ((abs(a.fb_sum) * 200 + a.fb_n) // (2 * a.fb_n)) * sign(a.fb_sum) * 0.01 END
         AS DECIMAL(16, 2)) AS average_feedback_score,
    s.launch AS event_launch_date,
    md5(s.eventid || strftime(s.d, '%Y-%m-%d')) AS _unique_key,
    TIMESTAMP '2024-04-29 00:00:00' AS _updated_at
FROM spine s
LEFT JOIN daily a
  ON a.eventid IS NOT DISTINCT FROM s.eventid AND a.eventtype IS NOT DISTINCT FROM s.eventtype
 AND a.eventname IS NOT DISTINCT FROM s.eventname AND a.d = s.d
