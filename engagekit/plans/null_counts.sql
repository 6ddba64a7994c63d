-- NULLs in every column of the four raw tables.
SELECT 'telemetry_events' AS table_name, 'sessionid' AS column_name, CAST(count(*) FILTER (WHERE "sessionid" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM telemetry_events
UNION ALL
SELECT 'telemetry_events' AS table_name, 'eventts' AS column_name, CAST(count(*) FILTER (WHERE "eventts" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM telemetry_events
UNION ALL
SELECT 'telemetry_events' AS table_name, 'userid' AS column_name, CAST(count(*) FILTER (WHERE "userid" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM telemetry_events
UNION ALL
SELECT 'telemetry_events' AS table_name, 'eventid' AS column_name, CAST(count(*) FILTER (WHERE "eventid" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM telemetry_events
UNION ALL
SELECT 'telemetry_events' AS table_name, 'eventname' AS column_name, CAST(count(*) FILTER (WHERE "eventname" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM telemetry_events
UNION ALL
SELECT 'telemetry_events' AS table_name, 'eventtype' AS column_name, CAST(count(*) FILTER (WHERE "eventtype" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM telemetry_events
UNION ALL
SELECT 'telemetry_events' AS table_name, 'numdocs' AS column_name, CAST(count(*) FILTER (WHERE "numdocs" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM telemetry_events
UNION ALL
SELECT 'telemetry_events' AS table_name, 'feedbackscore' AS column_name, CAST(count(*) FILTER (WHERE "feedbackscore" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM telemetry_events
UNION ALL
SELECT 'telemetry_events' AS table_name, 'ingestedat' AS column_name, CAST(count(*) FILTER (WHERE "ingestedat" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM telemetry_events
UNION ALL
SELECT 'app_users' AS table_name, 'id' AS column_name, CAST(count(*) FILTER (WHERE "id" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'firmid' AS column_name, CAST(count(*) FILTER (WHERE "firmid" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'firstname' AS column_name, CAST(count(*) FILTER (WHERE "firstname" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'lastname' AS column_name, CAST(count(*) FILTER (WHERE "lastname" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE "email" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'roletitle' AS column_name, CAST(count(*) FILTER (WHERE "roletitle" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'isactive' AS column_name, CAST(count(*) FILTER (WHERE "isactive" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'isverified' AS column_name, CAST(count(*) FILTER (WHERE "isverified" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'isadmin' AS column_name, CAST(count(*) FILTER (WHERE "isadmin" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'activatedat' AS column_name, CAST(count(*) FILTER (WHERE "activatedat" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'lastloginat' AS column_name, CAST(count(*) FILTER (WHERE "lastloginat" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'createdat' AS column_name, CAST(count(*) FILTER (WHERE "createdat" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL
SELECT 'app_users' AS table_name, 'modifiedat' AS column_name, CAST(count(*) FILTER (WHERE "modifiedat" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM app_users
UNION ALL
SELECT 'crm_firms' AS table_name, 'id__c' AS column_name, CAST(count(*) FILTER (WHERE "id__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'account_name__c' AS column_name, CAST(count(*) FILTER (WHERE "account_name__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'practice_area__c' AS column_name, CAST(count(*) FILTER (WHERE "practice_area__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'client_base__c' AS column_name, CAST(count(*) FILTER (WHERE "client_base__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'client_service_region__c' AS column_name, CAST(count(*) FILTER (WHERE "client_service_region__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'client_service_sub_region__c' AS column_name, CAST(count(*) FILTER (WHERE "client_service_sub_region__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'market_segment__c' AS column_name, CAST(count(*) FILTER (WHERE "market_segment__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'country__c' AS column_name, CAST(count(*) FILTER (WHERE "country__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'state__c' AS column_name, CAST(count(*) FILTER (WHERE "state__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'city__c' AS column_name, CAST(count(*) FILTER (WHERE "city__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'zip__c' AS column_name, CAST(count(*) FILTER (WHERE "zip__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'firm_size__c' AS column_name, CAST(count(*) FILTER (WHERE "firm_size__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'arr_in_usd__c' AS column_name, CAST(count(*) FILTER (WHERE "arr_in_usd__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'is_active__c' AS column_name, CAST(count(*) FILTER (WHERE "is_active__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'created_at__c' AS column_name, CAST(count(*) FILTER (WHERE "created_at__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'crm_firms' AS table_name, 'last_modified_date__c' AS column_name, CAST(count(*) FILTER (WHERE "last_modified_date__c" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM crm_firms
UNION ALL
SELECT 'firm_size_snapshots' AS table_name, 'firm_id' AS column_name, CAST(count(*) FILTER (WHERE "firm_id" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM firm_size_snapshots
UNION ALL
SELECT 'firm_size_snapshots' AS table_name, 'snapshot_date' AS column_name, CAST(count(*) FILTER (WHERE "snapshot_date" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM firm_size_snapshots
UNION ALL
SELECT 'firm_size_snapshots' AS table_name, 'firm_size' AS column_name, CAST(count(*) FILTER (WHERE "firm_size" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM firm_size_snapshots
UNION ALL
SELECT 'firm_size_snapshots' AS table_name, 'captured_at' AS column_name, CAST(count(*) FILTER (WHERE "captured_at" IS NULL) AS BIGINT) AS null_count, CAST(count(*) AS BIGINT) AS row_count FROM firm_size_snapshots
