-- Late and after-close deliveries per month of event time.
SELECT strftime(eventts, '%Y-%m') AS activity_month,
       CAST(count(*) AS BIGINT) AS event_rows,
       CAST(count(*) FILTER (WHERE epoch_us(ingestedat) - epoch_us(eventts) > CAST(86400000000 AS BIGINT)) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE ingestedat > CAST(last_day(CAST(eventts AS DATE)) + 3 AS TIMESTAMP)) AS BIGINT) AS after_close_rows,
       max(epoch_us(ingestedat) - epoch_us(eventts)) / 3600000000.0 AS max_delay_hours
FROM telemetry_events GROUP BY 1
