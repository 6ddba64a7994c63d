-- Share of each firm's monthly events by product area.
WITH g AS (
    SELECT u.firmid AS firm_id, strftime(e.eventts, '%Y-%m') AS activity_month, e.eventtype AS event_type,
           count(*) AS n
    FROM telemetry_events e JOIN app_users u ON u.id = e.userid
    WHERE CAST(e.eventts AS DATE) <= DATE '2024-04-29' AND u.firmid IS NOT NULL
      AND e.eventtype IN ('assistant', 'vault', 'workflow')
    GROUP BY ALL
)
SELECT firm_id, activity_month, event_type, CAST(n AS BIGINT) AS event_rows,
       n / sum(n) OVER (PARTITION BY firm_id, activity_month) AS share
FROM g
