WITH states AS (
    SELECT kind, delivery_id, event_at AS since,
        lead(event_at, 1, TIMESTAMP 'infinity') OVER (PARTITION BY path ORDER BY event_at, event_id) AS until
    FROM folder_events
),
held AS (
    SELECT DISTINCT sales AS sale, since, until
    FROM sheet_rows
    NATURAL JOIN (${merged_sales}) AS sales
    JOIN states USING (delivery_id)
    WHERE kind = 'put' AND since < until
),
marked AS (
    SELECT *, coalesce(since > max(until) OVER earlier, true) AS after_gap
    FROM held
    WINDOW earlier AS (PARTITION BY sale ORDER BY since, until ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
periods AS (
    SELECT sale, period_no, min(since) AS valid_from, nullif(max(until), TIMESTAMP 'infinity') AS valid_to
    FROM (SELECT *, sum(after_gap::INT) OVER (PARTITION BY sale ORDER BY since, until)::INT AS period_no FROM marked)
    GROUP BY ALL
)
SELECT sale.*, period_no, valid_from, valid_to FROM periods
