-- Event rows per month by the first reason they cannot be attributed to a firm.
WITH ev AS (
    SELECT strftime(e.eventts, '%Y-%m') AS activity_month,
        CASE
            WHEN e.userid IS NULL THEN 'null_user'
            WHEN u.id IS NULL THEN 'unknown_user'
            WHEN NOT coalesce(u.isactive AND u.isverified AND NOT u.isadmin, false)
                 OR u.activatedat IS NULL THEN 'ineligible_user'
            WHEN u.firmid IS NULL THEN 'null_firm'
            WHEN f.id__c IS NULL THEN 'unknown_firm'
            WHEN NOT coalesce(f.is_active__c, false) THEN 'inactive_firm'
            ELSE 'attributed'
        END AS reason
    FROM telemetry_events e
    LEFT JOIN app_users u ON u.id = e.userid
    LEFT JOIN crm_firms f ON f.id__c = u.firmid
    WHERE CAST(e.eventts AS DATE) <= DATE '2024-04-29'
)
SELECT activity_month, reason, CAST(count(*) AS BIGINT) AS event_rows FROM ev GROUP BY ALL
