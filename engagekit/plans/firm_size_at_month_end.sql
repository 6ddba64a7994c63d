-- Headcount in force at each month end for each active firm month.
WITH months AS (
    SELECT CAST(m AS DATE) AS month
    FROM generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-04-01', INTERVAL 1 MONTH) t(m)
), firms AS (
    SELECT id__c AS firm_id, account_name__c AS firm_name, practice_area__c AS practice_area,
           client_base__c AS client_base, client_service_region__c AS client_service_region,
           client_service_sub_region__c AS client_service_sub_region,
           market_segment__c AS market_segment, country__c AS country,
           CAST(ROUND(firm_size__c) AS BIGINT) AS firm_size,
           CAST(date_trunc('month', created_at__c) AS DATE) AS reg
    FROM crm_firms WHERE is_active__c
), firm_months AS (
    SELECT f.*, m.month FROM firms f JOIN months m ON m.month >= f.reg
), caps AS (
    SELECT firm_id, snapshot_date, arg_max_null(firm_size, captured_at) AS firm_size
    FROM firm_size_snapshots GROUP BY ALL
), flagged AS (
    SELECT *, CASE WHEN lag(snapshot_date) OVER w IS NULL THEN 1
                   WHEN firm_size IS NOT DISTINCT FROM lag(firm_size) OVER w THEN 0 ELSE 1 END AS new_v
    FROM caps WINDOW w AS (PARTITION BY firm_id ORDER BY snapshot_date)
), numbered AS (
    SELECT *, sum(new_v) OVER (PARTITION BY firm_id ORDER BY snapshot_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS v
    FROM flagged
), versions AS (
    SELECT firm_id, v, min(snapshot_date) AS valid_from, arg_min_null(firm_size, snapshot_date) AS firm_size
    FROM numbered GROUP BY ALL
), history AS (
    SELECT firm_id, valid_from, lead(valid_from) OVER (PARTITION BY firm_id ORDER BY valid_from) AS valid_to,
           CAST(firm_size AS BIGINT) AS firm_size
    FROM versions
)
SELECT strftime(fm.month, '%Y-%m') AS reporting_month, fm.firm_id, h.firm_size AS size_at_month_end,
       fm.firm_size AS current_size
FROM firm_months fm
LEFT JOIN history h ON h.firm_id = fm.firm_id AND h.valid_from <= last_day(fm.month)
                   AND (h.valid_to IS NULL OR last_day(fm.month) < h.valid_to)
