-- Usage at every level of period, event type and firm group.
WITH clean AS (
{clean_attributed_events}
), ev AS (
    SELECT strftime(activity_date, '%Y-%m') AS month, strftime(activity_date, '%Y') || '-q' || quarter(activity_date) AS quarter,
           coalesce(event_type, 'unknown') AS t, coalesce(practice_area, 'unknown') AS p,
           coalesce(client_base, 'unknown') AS b, coalesce(market_segment, 'unknown') AS s,
           user_id, firm_id, number_of_documents, feedback_score
    FROM clean WHERE activity_date <= DATE '2024-04-29'
)
SELECT coalesce(month, quarter, 'all') AS period, coalesce(t, 'all') AS event_type, coalesce(p, 'all') AS practice_area,
       coalesce(b, 'all') AS client_base, coalesce(s, 'all') AS market_segment, count(*) AS events,
       count(DISTINCT user_id) AS unique_users, count(DISTINCT firm_id) AS unique_firms,
       CAST(coalesce(sum(number_of_documents), 0) AS BIGINT) AS documents,
       CAST(coalesce(round(CAST(sum(feedback_score) AS DECIMAL(18, 6)) / count(feedback_score), 2), 0) AS DECIMAL(16, 2))
           AS average_feedback_score
FROM ev
GROUP BY GROUPING SETS ((month), (quarter), ()), CUBE (t, p, b, s)
