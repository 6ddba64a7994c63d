-- Type-2 history of firm headcount from the monthly snapshots.
WITH caps AS (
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
SELECT firm_id, valid_from, valid_to, firm_size, valid_to IS NULL AS is_current FROM history
