-- Mean rating of each event kind by power users and by everyone else.
WITH deduped AS (
{dedupe_events}
), engagement AS (
{monthly_user_engagement}
), power AS (
{power_user_list}
), rated AS (
    SELECT d.event_id, d.feedback_score AS score, p.user_id IS NOT NULL AS is_power
    FROM deduped d
    JOIN engagement e ON e.user_id = d.user_id AND e.activity_month = strftime(d.activity_date, '%Y-%m')
    LEFT JOIN power p ON p.user_id = e.user_id AND p.activity_month = e.activity_month
    WHERE d.feedback_score BETWEEN 1 AND 5 AND d.activity_date <= DATE '2024-04-29'
)
SELECT event_id, count(*) FILTER (is_power) AS power_ratings, avg(score) FILTER (is_power) AS power_mean,
       count(*) FILTER (NOT is_power) AS other_ratings, avg(score) FILTER (NOT is_power) AS other_mean,
       avg(score) FILTER (is_power) - avg(score) FILTER (NOT is_power) AS gap
FROM rated GROUP BY event_id
