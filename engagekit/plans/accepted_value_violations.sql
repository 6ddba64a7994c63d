-- Values outside the declared lists (exact comparison, NULL passes).
SELECT 'telemetry_events' AS table_name, 'eventtype' AS column_name, eventtype AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM telemetry_events WHERE eventtype IS NOT NULL AND eventtype NOT IN ('assistant', 'vault', 'workflow') GROUP BY 3
UNION ALL
SELECT 'crm_firms' AS table_name, 'practice_area__c' AS column_name, practice_area__c AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM crm_firms WHERE practice_area__c IS NOT NULL AND practice_area__c NOT IN ('Litigation', 'Corporate Law', 'Intellectual Property', 'Family/Immigration', 'Employment/Labor') GROUP BY 3
UNION ALL
SELECT 'crm_firms' AS table_name, 'client_base__c' AS column_name, client_base__c AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM crm_firms WHERE client_base__c IS NOT NULL AND client_base__c NOT IN ('B2B-Centric', 'B2C-Centric', 'Mixed') GROUP BY 3
UNION ALL
SELECT 'crm_firms' AS table_name, 'client_service_region__c' AS column_name, client_service_region__c AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM crm_firms WHERE client_service_region__c IS NOT NULL AND client_service_region__c NOT IN ('North America', 'Europe', 'Asia-Pacific', 'Latin America', 'Africa') GROUP BY 3
UNION ALL
SELECT 'crm_firms' AS table_name, 'client_service_sub_region__c' AS column_name, client_service_sub_region__c AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM crm_firms WHERE client_service_sub_region__c IS NOT NULL AND client_service_sub_region__c NOT IN ('east', 'west', 'central', 'north', 'south', 'northeast', 'southeast', 'northwest', 'southwest') GROUP BY 3
UNION ALL
SELECT 'crm_firms' AS table_name, 'market_segment__c' AS column_name, market_segment__c AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM crm_firms WHERE market_segment__c IS NOT NULL AND market_segment__c NOT IN ('Small Firms', 'Mid-sized Firms', 'Large Firms', 'Enterprise Firms') GROUP BY 3
