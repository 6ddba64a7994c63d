-- Events without repeats, with users, firms and declared values repaired where one meaning is possible.
WITH ev AS (
    SELECT CAST(eventts AS DATE) AS activity_date, sessionid AS session_id, userid AS user_id,
           eventid AS event_id, eventname AS event_name, eventtype AS event_type,
           CAST(ROUND(numdocs) AS BIGINT) AS number_of_documents,
           CAST(ROUND(feedbackscore) AS BIGINT) AS feedback_score, eventts AS created_at, ingestedat
    FROM telemetry_events
), first_delivery AS (
    SELECT * FROM ev QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY ingestedat) = 1
), prev AS (
    SELECT *, lag(created_at) OVER (
        PARTITION BY user_id, event_id, event_type, event_name, number_of_documents, feedback_score
        ORDER BY created_at, session_id) AS prev_at
    FROM first_delivery
), deduped AS (
    SELECT * FROM prev WHERE prev_at IS NULL OR epoch_us(created_at) - epoch_us(prev_at) > 3000000
), declared(kind, value) AS (
    VALUES ('type', 'assistant'), ('type', 'vault'), ('type', 'workflow'),
           ('practice', 'Litigation'), ('practice', 'Corporate Law'), ('practice', 'Intellectual Property'),
           ('practice', 'Family/Immigration'), ('practice', 'Employment/Labor'),
           ('base', 'B2B-Centric'), ('base', 'B2C-Centric'), ('base', 'Mixed'),
           ('segment', 'Small Firms'), ('segment', 'Mid-sized Firms'), ('segment', 'Large Firms'),
           ('segment', 'Enterprise Firms')
)
SELECT d.session_id, d.activity_date, u.user_id, f.firm_id, d.event_id,
       (SELECT value FROM declared WHERE kind = 'type' AND lower(value) = lower(trim(d.event_type, E' \t\r\n'))) AS event_type,
       d.number_of_documents, d.feedback_score,
       (SELECT value FROM declared WHERE kind = 'practice' AND lower(value) = lower(trim(c.practice_area__c, E' \t\r\n'))) AS practice_area,
       (SELECT value FROM declared WHERE kind = 'base' AND lower(value) = lower(trim(c.client_base__c, E' \t\r\n'))) AS client_base,
       (SELECT value FROM declared WHERE kind = 'segment' AND lower(value) = lower(trim(c.market_segment__c, E' \t\r\n'))) AS market_segment,
       d.created_at
FROM deduped d
LEFT JOIN (
    SELECT r.user_id AS delivered, coalesce(
        (SELECT min(id) FROM app_users WHERE id = r.user_id),
        (SELECT CASE WHEN count(DISTINCT id) = 1 THEN min(id) END FROM app_users
         WHERE lower(trim(id, E' \t\r\n')) = lower(trim(r.user_id, E' \t\r\n')))) AS user_id
    FROM (SELECT DISTINCT user_id FROM deduped WHERE user_id IS NOT NULL) r
) u ON u.delivered = d.user_id
LEFT JOIN (
    SELECT a.id, coalesce(
        (SELECT min(id__c) FROM crm_firms WHERE id__c = a.firmid),
        (SELECT CASE WHEN count(DISTINCT id__c) = 1 THEN min(id__c) END FROM crm_firms
         WHERE length(a.firmid) = 15 AND left(id__c, 15) = a.firmid)) AS firm_id
    FROM app_users a
) f ON f.id = u.user_id
LEFT JOIN crm_firms c ON c.id__c = f.firm_id
