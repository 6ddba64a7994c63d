-- Age of each raw source's newest row against a 24-hour limit.
WITH f AS (
SELECT 'telemetry_events' AS table_name, max(ingestedat) FILTER (WHERE ingestedat <= TIMESTAMP '2024-04-30 00:00:00') AS newest_at,
       CAST(count(*) FILTER (WHERE ingestedat > TIMESTAMP '2024-04-30 00:00:00') AS BIGINT) AS future_rows,
       (epoch_us(TIMESTAMP '2024-04-30 00:00:00') - epoch_us(max(ingestedat) FILTER (WHERE ingestedat <= TIMESTAMP '2024-04-30 00:00:00'))) / 3600000000.0 AS age_hours
FROM telemetry_events
UNION ALL
SELECT 'app_users' AS table_name, max(modifiedat) FILTER (WHERE modifiedat <= TIMESTAMP '2024-04-30 00:00:00') AS newest_at,
       CAST(count(*) FILTER (WHERE modifiedat > TIMESTAMP '2024-04-30 00:00:00') AS BIGINT) AS future_rows,
       (epoch_us(TIMESTAMP '2024-04-30 00:00:00') - epoch_us(max(modifiedat) FILTER (WHERE modifiedat <= TIMESTAMP '2024-04-30 00:00:00'))) / 3600000000.0 AS age_hours
FROM app_users
UNION ALL
SELECT 'crm_firms' AS table_name, max(last_modified_date__c) FILTER (WHERE last_modified_date__c <= TIMESTAMP '2024-04-30 00:00:00') AS newest_at,
       CAST(count(*) FILTER (WHERE last_modified_date__c > TIMESTAMP '2024-04-30 00:00:00') AS BIGINT) AS future_rows,
       (epoch_us(TIMESTAMP '2024-04-30 00:00:00') - epoch_us(max(last_modified_date__c) FILTER (WHERE last_modified_date__c <= TIMESTAMP '2024-04-30 00:00:00'))) / 3600000000.0 AS age_hours
FROM crm_firms
UNION ALL
SELECT 'firm_size_snapshots' AS table_name, max(captured_at) FILTER (WHERE captured_at <= TIMESTAMP '2024-04-30 00:00:00') AS newest_at,
       CAST(count(*) FILTER (WHERE captured_at > TIMESTAMP '2024-04-30 00:00:00') AS BIGINT) AS future_rows,
       (epoch_us(TIMESTAMP '2024-04-30 00:00:00') - epoch_us(max(captured_at) FILTER (WHERE captured_at <= TIMESTAMP '2024-04-30 00:00:00'))) / 3600000000.0 AS age_hours
FROM firm_size_snapshots
)
SELECT *, CASE WHEN age_hours <= 24 THEN 'fresh' ELSE 'stale' END AS status FROM f
