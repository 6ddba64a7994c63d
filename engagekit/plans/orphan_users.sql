-- Users whose firm reference matches no CRM account.
SELECT u.id AS user_id, u.firmid AS firm_id
FROM app_users u
WHERE u.firmid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crm_firms f WHERE f.id__c = u.firmid)
