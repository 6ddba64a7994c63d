-- Key values occurring more than once in the raw events, users and firms.
SELECT 'telemetry_events' AS table_name, sessionid AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM telemetry_events WHERE sessionid IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'app_users', id, CAST(count(*) AS BIGINT) FROM app_users WHERE id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'crm_firms', id__c, CAST(count(*) AS BIGINT) FROM crm_firms WHERE id__c IS NOT NULL GROUP BY 2 HAVING count(*) > 1
