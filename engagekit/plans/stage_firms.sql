-- Base firms: CRM accounts renamed and typed, with a registration month.
SELECT
    id__c AS firm_id,
    account_name__c AS firm_name,
    practice_area__c AS practice_area,
    client_base__c AS client_base,
    client_service_region__c AS client_service_region,
    client_service_sub_region__c AS client_service_sub_region,
    market_segment__c AS market_segment,
    country__c AS country,
    state__c AS state,
    city__c AS city,
    zip__c AS zip_code,
    CAST(ROUND(firm_size__c) AS BIGINT) AS firm_size,
    CAST(arr_in_usd__c AS DECIMAL(16, 2)) AS arr_in_thousands_usd,
    is_active__c AS is_active,
    strftime(created_at__c, '%Y-%m') AS registered_month,
    created_at__c AS sys_created_at,
    last_modified_date__c AS sys_modified_at,
    TIMESTAMP '2024-04-29 00:00:00' AS _updated_at
FROM crm_firms
