-- Launch date, volume and delivered name/type variants of each event id.
SELECT eventid AS event_id, min(CAST(eventts AS DATE)) AS launch_date,
       max(CAST(eventts AS DATE)) AS last_seen_date, CAST(count(*) AS BIGINT) AS event_rows,
       CAST(count(DISTINCT eventname) AS BIGINT) AS name_variants,
       CAST(count(DISTINCT eventtype) AS BIGINT) AS type_variants
FROM telemetry_events WHERE CAST(eventts AS DATE) <= DATE '2024-04-29'
GROUP BY 1
