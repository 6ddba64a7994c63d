-- Primary-key and not-null violations of the staged events, users and firms.
WITH s_events AS (SELECT CAST(eventts AS DATE) AS activity_date, sessionid AS session_id, userid AS user_id, eventid AS event_id, eventts AS created_at FROM telemetry_events),
s_users AS (SELECT CAST(activatedat AS DATE) AS activation_date, id AS user_id, firmid AS firm_id, firstname AS first_name, lastname AS last_name, email AS email_address, activatedat AS user_activated_at FROM app_users),
s_firms AS (SELECT id__c AS firm_id, account_name__c AS firm_name, practice_area__c AS practice_area, client_base__c AS client_base, client_service_region__c AS client_service_region, client_service_sub_region__c AS client_service_sub_region, market_segment__c AS market_segment, country__c AS country, state__c AS state, CAST(ROUND(firm_size__c) AS BIGINT) AS firm_size, arr_in_usd__c AS arr_in_thousands_usd FROM crm_firms)
SELECT 'events' AS table_name, 'primary_key' AS constraint_kind, 'session_id' AS column_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT session_id, count(*) AS n FROM s_events GROUP BY 1) g
                      WHERE session_id IS NULL OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'events', 'not_null', 'activity_date', CAST(count(*) FILTER (WHERE activity_date IS NULL) AS BIGINT) FROM s_events
UNION ALL
SELECT 'events', 'not_null', 'session_id', CAST(count(*) FILTER (WHERE session_id IS NULL) AS BIGINT) FROM s_events
UNION ALL
SELECT 'events', 'not_null', 'user_id', CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM s_events
UNION ALL
SELECT 'events', 'not_null', 'event_id', CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) FROM s_events
UNION ALL
SELECT 'events', 'not_null', 'created_at', CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) FROM s_events
UNION ALL
SELECT 'users' AS table_name, 'primary_key' AS constraint_kind, 'user_id' AS column_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT user_id, count(*) AS n FROM s_users GROUP BY 1) g
                      WHERE user_id IS NULL OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'users', 'not_null', 'activation_date', CAST(count(*) FILTER (WHERE activation_date IS NULL) AS BIGINT) FROM s_users
UNION ALL
SELECT 'users', 'not_null', 'user_id', CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM s_users
UNION ALL
SELECT 'users', 'not_null', 'firm_id', CAST(count(*) FILTER (WHERE firm_id IS NULL) AS BIGINT) FROM s_users
UNION ALL
SELECT 'users', 'not_null', 'first_name', CAST(count(*) FILTER (WHERE first_name IS NULL) AS BIGINT) FROM s_users
UNION ALL
SELECT 'users', 'not_null', 'last_name', CAST(count(*) FILTER (WHERE last_name IS NULL) AS BIGINT) FROM s_users
UNION ALL
SELECT 'users', 'not_null', 'email_address', CAST(count(*) FILTER (WHERE email_address IS NULL) AS BIGINT) FROM s_users
UNION ALL
SELECT 'users', 'not_null', 'user_activated_at', CAST(count(*) FILTER (WHERE user_activated_at IS NULL) AS BIGINT) FROM s_users
UNION ALL
SELECT 'firms' AS table_name, 'primary_key' AS constraint_kind, 'firm_id' AS column_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT firm_id, count(*) AS n FROM s_firms GROUP BY 1) g
                      WHERE firm_id IS NULL OR n > 1), 0) AS BIGINT) AS violations
UNION ALL
SELECT 'firms', 'not_null', 'firm_id', CAST(count(*) FILTER (WHERE firm_id IS NULL) AS BIGINT) FROM s_firms
UNION ALL
SELECT 'firms', 'not_null', 'firm_name', CAST(count(*) FILTER (WHERE firm_name IS NULL) AS BIGINT) FROM s_firms
UNION ALL
SELECT 'firms', 'not_null', 'practice_area', CAST(count(*) FILTER (WHERE practice_area IS NULL) AS BIGINT) FROM s_firms
UNION ALL
SELECT 'firms', 'not_null', 'client_base', CAST(count(*) FILTER (WHERE client_base IS NULL) AS BIGINT) FROM s_firms
UNION ALL
SELECT 'firms', 'not_null', 'client_service_region', CAST(count(*) FILTER (WHERE client_service_region IS NULL) AS BIGINT) FROM s_firms
UNION ALL
SELECT 'firms', 'not_null', 'client_service_sub_region', CAST(count(*) FILTER (WHERE client_service_sub_region IS NULL) AS BIGINT) FROM s_firms
UNION ALL
SELECT 'firms', 'not_null', 'market_segment', CAST(count(*) FILTER (WHERE market_segment IS NULL) AS BIGINT) FROM s_firms
UNION ALL
SELECT 'firms', 'not_null', 'country', CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) FROM s_firms
UNION ALL
SELECT 'firms', 'not_null', 'state', CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) FROM s_firms
UNION ALL
SELECT 'firms', 'not_null', 'firm_size', CAST(count(*) FILTER (WHERE firm_size IS NULL) AS BIGINT) FROM s_firms
UNION ALL
SELECT 'firms', 'not_null', 'arr_in_thousands_usd', CAST(count(*) FILTER (WHERE arr_in_thousands_usd IS NULL) AS BIGINT) FROM s_firms
